"""Diagnostic warnings for runs that would otherwise appear successful."""

import logging
from enum import StrEnum

log = logging.getLogger("netlapse")


class Finding(StrEnum):
    """Warning codes logged during a run and reported by `run_diagnostics` for a run log."""

    UNKNOWN_COUNTRY = "unknown_country"
    CATALOGUE_FAILED = "catalogue_failed"
    EMPTY_WINDOW = "empty_window"
    COUNTRY_NO_CONTINENT = "country_no_continent"
    REGION_NO_CONTINENT = "region_no_continent"

    def report(self, detail: str) -> None:
        log.warning("%s: %s", self.value, detail)
