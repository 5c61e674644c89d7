"""Tokenizer vocabularies: read on Spark's driver, built once in each Python worker.

The files' contents travel to the executors with the tasks, so only the driver needs the files.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

# Pre-token pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder``, by default the one in $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


@lru_cache(maxsize=2)
def rank_encoding(rank_file: bytes):
    """The byte-level BPE of a rank file (one base64 token and its rank a line)."""
    import tiktoken
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@lru_cache(maxsize=2)
def json_tokenizer(json_file: bytes):
    """The tokenizer of a JSON file; special tokens' strings in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(json_file.decode())
    tokenizer.encode_special_tokens = True
    return tokenizer
