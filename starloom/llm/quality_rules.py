"""Document quality rules as a ledger of failure bits.

Every text is measured once, and every rule is checked once. The ledger keeps the measurements
and one bit for each failed rule, so that policies (named, versioned sets of rules) can be
applied, compared and ablated later with bit operations, without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL_LETTERS = CAPITALS.lower()
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals", "n_small_letters")
# A rule's bit is its place here; add new rules at the end, so that stored ledgers stay valid.
# Conditions are SQL over the measurements and say when a document fails.
RULES = {
    "few_words": "m.n_words < 50",
    "repeated_words": "100 * m.n_repeat_words > 50 * m.n_words",
    "symbols": "10 * m.n_symbols > m.n_words",
    "short_words": "m.word_chars < 2 * m.n_words",
    "long_words": "m.word_chars > 12 * m.n_words",
    "repeated_lines": "100 * m.n_dup_lines > 50 * m.n_lines",
    "capitals": "m.n_capitals > m.n_small_letters",
}


@dataclass(frozen=True)
class Policy:
    """A named version of a choice of rules; a document is kept if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", 1, ("few_words", "repeated_words"))
FULL_POLICY = Policy("full", 1, tuple(RULES))


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words lie between ASCII white space. ``word_chars`` counts their code points, ``n_lines`` the
    lines that hold a word, ``n_dup_lines`` those of them that equal an earlier one, and
    ``n_repeat_words`` the words in three-word windows that occur twice or more.
    """
    data = text.encode()
    words = data.split()

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    found = Counter(windows)
    repeated = covered = 0
    if len(found) < len(windows):
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    return (len(words), len(text) - count(WHITE_SPACE), count(SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated, count(CAPITALS), count(SMALL_LETTERS))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measurements(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text or "") for text in texts], columns=list(MEASURES))


def failure_bits() -> Column:
    """One bit for each rule that the measurements in the struct ``m`` fail."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, fails in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits)


def rule_ledger(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules``, one row for each document.

    Null and empty texts have no words, so they fail ``few_words``.
    """
    measured = docs.select(docs[id_column].alias("doc_id"),
                           measurements(docs[text_column].cast("string")).alias("m"))
    return measured.select("doc_id", "m.*", failure_bits().alias("failed_rules"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failing`` (documents that fail it) and
    ``only_by_this`` (those that the policy would keep without it)."""
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("documents"))
    bits = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
        for rule in policy.rules)))

    def documents_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))

    return (patterns.select("failed", "documents", bits.alias("r")).groupBy("r.rule")
            .agg(documents_where(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("failing"),
                 documents_where(F.col("failed") == F.col("r.bit")).alias("only_by_this")))


def keep_documents(docs: DataFrame, policy: Policy = FULL_POLICY,
                   text_column: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    measured = docs.select(F.struct("*").alias("doc"),
                           measurements(docs[text_column].cast("string")).alias("m"))
    return (measured.select("doc", failure_bits().alias("failed_rules"))
            .where(passes(policy)).select("doc.*"))
