"""Rows that most tests of the text operators share."""

from __future__ import annotations

import pytest

# Invented texts: empty, odd white space, several scripts, repeats, and a long one.
TEXTS = [
    None, "", " ", "\n\n  \n", "One short line.", "One short line.", "It's  two   spaces\tand tabs ",
    " leading space, they'll say 'tis 1234567 times!!", "Zażółć gęślą jaźń — 東京タワー 🗼🗼",
    "no-break space em space　ideographic  ", "combining é and ́alone",
    "<|endoftext|> is ordinary text here", "x" * 300, "\x00 nul \x1f unit separator \x85 next",
    "Long text of many words, with 3 numbers and 'quotes'. \n\n" * 400 + "end",
]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(TEXTS))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table that also has columns named like those the operators add."""
    rows = [(i, text, "m", 1.5, 7) for i, text in texts.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, m string, ids double, failed_rules int").repartition(3)
