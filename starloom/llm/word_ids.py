"""Token ids of many texts, with each distinct word encoded once.

Pre-tokenisers never join text across certain places (before white space that follows other
text, for instance), so a text's ids are its words' ids in order. Words repeat, and looking up
an encoded word is far cheaper than merging its characters again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.vocabulary import json_tokenizer

# Unicode white space and the four separators that some libraries count as such.
SPACE = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space with the text that follows it.
SPACED_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACE_RUN = f"[{SPACE}] "

Words = tuple[pa.Array, np.ndarray]
# Arrays of different lengths in one array, and each one's length.
Ragged = tuple[np.ndarray, np.ndarray]
# Stands between words that are encoded together; a single token in the vocabularies used.
MARK, WORDS_TOGETHER = "~", 16


def plain_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, which is dropped; and where each text's words end."""
    lists = pc.ascii_split_whitespace(texts)
    return lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()


def small_words(texts: pa.Array) -> Words:
    """Plain words for tokenizers that lower all letters. Only words of ASCII letters are lowered
    here: elsewhere, lowering before composing accents can give other characters."""
    words, ends = plain_words(texts)
    return pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words), ends


def spaced_words(texts: pa.Array) -> Words:
    """Words with the white space before them; and where each text's words end."""
    if pc.any(pc.match_substring_regex(texts, SPACE_RUN)).as_py():
        found = [SPACED_WORD.findall(text) for text in texts.to_pylist()]
        return pa.array(chain.from_iterable(found), pa.string()), np.cumsum([*map(len, found)])
    # Only single spaces: cut there, and give the space back to all words but the first.
    lists = pc.split_pattern(texts, " ")
    words, ends = lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    first = np.zeros(len(words), bool)
    first[np.concatenate([[0], ends[:-1]])] = True
    return pc.if_else(pa.array(first), words, pc.binary_join_element_wise(" ", words, "")), ends


def take(values: Ragged, chosen: np.ndarray) -> Ragged:
    """The chosen arrays, in that order."""
    flat, sizes = values
    starts, new_sizes = (np.cumsum(sizes) - sizes)[chosen], sizes[chosen]
    shift = np.repeat(starts - (np.cumsum(new_sizes) - new_sizes), new_sizes)
    return flat[np.arange(len(shift)) + shift], new_sizes


def encode_words(tokenizer, words: pa.Array) -> Ragged:
    """Token ids of each word.

    Most words are encoded many at a time, with marks between them, as calls cost more than most
    words do. Apart go words that hold the mark, those with white space at their end and, if
    words start with white space, those that don't.
    """
    mark = tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
    spaced = pc.any(pc.match_substring_regex(words, f"^[{SPACE}]")).as_py()
    odd = f"^$|{MARK}|[{SPACE}]$" + f"|^[^{SPACE}]" * bool(spaced)
    apart = pc.match_substring_regex(words, odd if len(mark) == 1 else "")
    together, alone = (words.filter(x).to_pylist() for x in (pc.invert(apart), apart))
    end = f" {MARK}" if spaced else f" {MARK} "
    texts = [end.join([*together[i:i + WORDS_TOGETHER], ""])
             for i in range(0, len(together), WORDS_TOGETHER)]
    ids = _all_ids(tokenizer, texts)[0]
    marks = np.flatnonzero(ids == mark[0])
    alone_ids, alone_sizes = _all_ids(tokenizer, alone)
    found = (np.concatenate([np.delete(ids, marks), alone_ids]),
             np.concatenate([np.diff(marks, prepend=-1) - 1, alone_sizes]))
    return take(found, np.argsort(np.argsort(apart.to_numpy(zero_copy_only=False), kind="stable")))


def _all_ids(tokenizer, texts: list[str]) -> Ragged:
    lists = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return (np.fromiter(chain.from_iterable(lists), np.uint32),
            np.fromiter(map(len, lists), np.int64, len(lists)))


class WordIds:
    """Encodes texts by their distinct words, which ``split`` gives.

    The first ``keep`` words' ids are kept for later calls.
    """

    def __init__(self, tokenizer, split: Callable[[pa.Array], Words], keep: int = 600_000):
        self._tokenizer, self._split, self._keep = tokenizer, split, keep
        self._place: dict[str, int] = {}
        self._kept: Ragged = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the position where each text's ids end."""
        words, ends = self._split(texts)
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = words.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        place = np.fromiter(map(self._place.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        encoded = encode_words(self._tokenizer, coded.dictionary.take(pa.array(new)))
        place[new] = len(self._kept[1]) + np.arange(len(new))
        known = _joined(self._kept, encoded)
        room = new[:self._keep - len(self._place)]
        self._place.update(zip((distinct[i] for i in room), place[room].tolist(), strict=True))
        self._kept = _joined(self._kept, take(encoded, np.arange(len(room))))

        ids, sizes = take(known, place[codes])
        pa.default_memory_pool().release_unused()
        return ids, np.concatenate([[0], np.cumsum(sizes)])[ends]


@lru_cache(maxsize=1)
def worker_word_ids(tokenizer_file: bytes, split: Callable[[pa.Array], Words]) -> WordIds:
    """The one encoder of a Python worker, which keeps its words from task to task."""
    return WordIds(json_tokenizer(tokenizer_file), split)


def _joined(first: Ragged, second: Ragged) -> Ragged:
    return np.concatenate([first[0], second[0]]), np.concatenate([first[1], second[1]])
