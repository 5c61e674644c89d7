"""Token counts of documents under a unigram segmentation.

A word is cut into the vocabulary pieces whose scores have the largest sum. The distinct words of
the documents at hand go into a trie; a node holds the best score and number of tokens of the
prefix that leads to it, so words share the work for the prefixes they share, and a word's count
is read off the node where it ends. Counting needs no shuffle: each task keeps its own trie and
starts a new one when it has grown too large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrow_rows import id_and_text, slices
from starloom.llm.word_ids import plain_words

SLICE_BYTES = 8_000_000
COUNT_SCHEMA = "doc_id long, n_words long, n_tokens long, score double"
# Stands for the white space before a word, as in the piece vocabulary.
WORD_START = "▁"


class SegmentTrie:
    """Best segmentations of words, computed once for each shared prefix.

    ``pieces`` has the log probability of each vocabulary piece. A character that no piece covers
    costs one token for each of its UTF-8 bytes, at ``unknown`` each.
    """

    def __init__(self, pieces: dict[str, float], unknown: float, most_nodes: int = 400_000):
        self._pieces, self._unknown, self._most_nodes = pieces, unknown, most_nodes
        self._longest = max(map(len, pieces), default=1)
        self._clear()

    def count(self, word: str) -> tuple[float, int]:
        """Score and number of tokens of a word's best segmentation; of two equal ones, that
        whose last piece is shortest."""
        if len(self._scores) > self._most_nodes:
            self._clear()
        node, path = 0, [0]
        for end, character in enumerate(word, 1):
            key = node << 21 | ord(character)
            below = self._children.get(key)
            if below is None:
                below = self._children[key] = self._add(word, end, path)
            node = below
            path.append(node)
        return self._scores[node], self._tokens[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._tokens = [0.0], [0]

    def _add(self, word: str, end: int, path: list[int]) -> int:
        """A node for ``word[:end]``, from the nodes of its prefixes."""
        size = len(word[end - 1].encode())
        best = self._scores[path[end - 1]] + size * self._unknown
        tokens = self._tokens[path[end - 1]] + size
        for start in range(end - 1, max(-1, end - self._longest - 1), -1):
            score = self._pieces.get(word[start:end])
            if score is not None and (total := self._scores[path[start]] + score) > best:
                best, tokens = total, self._tokens[path[start]] + 1
        self._scores.append(best)
        self._tokens.append(tokens)
        return len(self._scores) - 1


@lru_cache(maxsize=2)
def piece_scores(model_file: bytes) -> tuple[dict[str, float], float]:
    """Log probabilities of a vocabulary's pieces, and of one byte of an unknown character.

    The vocabulary is ranked, not weighted, so a piece's probability follows Zipf's law: in
    proportion to one over its rank. Single characters rank last there, as merges come first.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_proto=model_file)
    ranked = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / rank for rank in range(1, len(ranked) + 2)))
    scores = {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ranked, 1)}
    return scores, -math.log(len(ranked) + 1) - total


def count_tokens(docs: DataFrame, model_file: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``score`` (log probability of the segmentation).

    Words lie between ASCII white space. Null and empty texts have no words and no tokens.
    """
    return id_and_text(docs, id_column, text_column).mapInArrow(_counter(model_file), COUNT_SCHEMA)


def _counter(model_file: bytes) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = SegmentTrie(*piece_scores(model_file))
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            words, ends = plain_words(batch.column("text"))
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy()
            # The empty strings around leading and trailing white space are no words.
            found = [trie.count(WORD_START + word) if word else (0.0, 0)
                     for word in coded.dictionary.to_pylist()]
            scores = np.array([score for score, _ in found], np.float64)
            tokens = np.array([number for _, number in found], np.int64)

            def by_text(values: np.ndarray, ends: np.ndarray = ends) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(values)])[ends]
                return np.diff(sums, prepend=0)

            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(by_text((tokens > 0)[codes].astype(np.int64))),
                 pa.array(by_text(tokens[codes])), pa.array(by_text(scores[codes]))],
                names=["doc_id", "n_words", "n_tokens", "score"])
    return count
