"""Unigram token counts against trying every segmentation."""

from __future__ import annotations

import math
import random

from starloom.llm.token_counts import SegmentTrie, WORD_START, count_tokens, piece_scores
from starloom.llm.vocabulary import vocabulary_file


def _slow_score(word: str, pieces: dict[str, float], unknown: float) -> float:
    """The best score over all ways to cut the word."""
    if not word:
        return 0.0
    found = [unknown * len(word[0].encode()) + _slow_score(word[1:], pieces, unknown)]
    found += [pieces[word[:end]] + _slow_score(word[end:], pieces, unknown)
              for end in range(1, len(word) + 1) if word[:end] in pieces]
    return max(found)


def test_segmentations_are_best_with_any_trie_size():
    pick = random.Random(8)
    pieces = {"".join(pick.choices("abc", k=pick.randrange(1, 4))): -pick.random() * 5 for _ in range(20)}
    for most_nodes in (3, 1000):
        trie = SegmentTrie(pieces, -6.0, most_nodes)
        for _ in range(200):
            word = "".join(pick.choices("abcé", k=pick.randrange(1, 8)))
            assert math.isclose(trie.count(word)[0], _slow_score(word, pieces, -6.0), abs_tol=1e-9)


def test_documents(spark, docs, texts):
    model = vocabulary_file("piece_bpe_32k.model")
    trie, rows = SegmentTrie(*piece_scores(model)), count_tokens(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [word.decode() for word in (texts[row.doc_id] or "").encode().split()]
        found = [trie.count(WORD_START + word) for word in words]
        assert (row.n_words, row.n_tokens) == (len(words), sum(n for _, n in found))
        assert math.isclose(row.score, sum(score for score, _ in found), rel_tol=1e-9, abs_tol=1e-6)
    assert count_tokens(docs.limit(0), model).count() == 0
