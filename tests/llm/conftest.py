"""A small collection with the odd rows that every text operator must handle."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, seed string, key long, found int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, very long and repeated ones, and columns named like internal ones."""
    long_text = " ".join(f"word{i % 5000} and more" for i in range(200_000))
    rows = [(0, None, None, None), (1, "", "en", "a"), (2, " \n\t ", "en", None), (3, "one", None, "a"),
            (4, "same text in two rows here", "en", "a"), (5, "same text in two rows here", "en", "b"),
            (6, long_text, "en", "a"), (7, "日本語 ünïcode 🤷 \x00 text", "xx", "b"), (7, "日本語 ünïcode 🤷 \x00 text", "xx", "b")]
    return spark.createDataFrame([(*r, "s", 1, 2) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
