from __future__ import annotations

import pytest

from tests.comparing import read_table_rows


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(medium) -> list[dict]:
    return read_table_rows(medium, "documents")


@pytest.fixture(scope="session")
def documents(table):
    """Build a DataFrame from `(doc_id, text)` rows."""
    return lambda *rows: table("doc_id long, text string", *rows)
