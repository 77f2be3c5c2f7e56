import json
from pathlib import Path

import pytest
from docmart.catalog import discover_queries
from tests.helpers import rows


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(
        query.__doc__ and f"`{name}`" in query_docs
        for name, query in discover_queries().items()
    )
