"""Generic relational building blocks used by the data products."""
from starloom.operators.joins import flag_known, keep_known, lookup_first, maybe_broadcast
from starloom.operators.keyed import (
    insert_ignore, pick_columns, pick_row, upsert_columns, upsert_replace,
)
from starloom.operators.ranking import rank_bounded, top_k, top_k_per_group

__all__ = [
    "flag_known", "insert_ignore", "keep_known", "lookup_first",
    "maybe_broadcast", "pick_columns", "pick_row", "rank_bounded", "top_k",
    "top_k_per_group", "upsert_columns", "upsert_replace",
]
