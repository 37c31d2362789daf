"""Looking at physical plans."""

import io
from contextlib import redirect_stdout


def explain_plan(table):
    with redirect_stdout(io.StringIO()) as text:
        table.explain()
    return text.getvalue()


def telemetry_scans(*plans):
    lines = "\n".join(plans).splitlines()
    return [line for line in lines if "FileScan" in line and "telemetry" in line]
