import re
from pathlib import Path

from airside.queries.catalog import named_queries


def test_documentation_lists_every_named_query():
    text = (Path(__file__).parents[2] / "docs/queries.md").read_text(encoding="utf-8")

    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(named_queries())
