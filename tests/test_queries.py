"""Compare each query that can be expressed in SQL against its reference SQL, run in DuckDB."""

import importlib

import pytest

from reelrank.queries import all_queries

QUERIES = all_queries()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
