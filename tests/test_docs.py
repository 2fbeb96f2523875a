"""Test that the documentation stays in sync with the named queries."""

from pathlib import Path

from platelens.catalog import discover_queries

ROOT = Path(__file__).parents[1]


def test_all_named_queries_are_documented():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        assert f"`{name}`" in readme
        assert f"### {name}\n\n{query.__doc__}\n" in query_docs
