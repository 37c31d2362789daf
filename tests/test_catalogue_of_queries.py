"""Check that the documentation lists exactly the registered queries."""

import re
from pathlib import Path
from netlapse.queries.index import all_queries


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^- \*\*`(\w+)`", text, re.MULTILINE)) == sorted(
        all_queries()
    )
