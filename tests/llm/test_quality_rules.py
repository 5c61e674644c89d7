"""Quality rules: measurements, the ledger's bits, policies and ablations."""

from __future__ import annotations

import re

from starloom.llm import quality_rules as rules

WORDS = " ".join(f"word{i}" for i in range(60))
# Invented junk and clean texts.
SAMPLES = {
    1: WORDS, 2: "the same " * 40, 3: " ".join(f"w{i} #$%" for i in range(60)), 4: None, 5: "",
    6: f"{WORDS}\n{WORDS}", 7: WORDS.upper(), 8: f"{WORDS}\n" + "again here\n" * 9,
    9: " \n\t", 10: f"{WORDS}   {WORDS[:20]}",
}


def _slow_measures(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
            "n_repeat_words": len(repeated)}


def test_measurements_match_a_plain_count(texts):
    for text in [*texts.values(), *SAMPLES.values()]:
        found = dict(zip(rules.MEASURES, rules.measure(text or ""), strict=True))
        assert _slow_measures(text or "").items() <= found.items()


def test_ledger_and_policies(spark):
    docs = spark.createDataFrame(list(SAMPLES.items()), "doc_id long, text string")
    ledger = rules.rule_ledger(docs)
    kept = {r.doc_id for r in ledger.where(rules.passes(rules.FULL_POLICY)).collect()}
    base = {r.doc_id for r in ledger.where(rules.passes(rules.BASE_POLICY)).collect()}
    assert kept == {1, 10} and base == {1, 3, 7, 8, 10}
    only = {r.rule: (r.failing, r.only_by_this)
            for r in rules.ablation(ledger, rules.FULL_POLICY).collect()}
    assert only["few_words"] == (3, 3) and only["capitals"] == (1, 1)
    assert only["symbols"] == (1, 1) and only["repeated_words"] == (2, 2)


def test_kept_documents_keep_their_columns(docs):
    kept = rules.keep_documents(docs, rules.Policy("any", 1, ()))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    assert rules.keep_documents(docs.limit(0)).count() == 0
