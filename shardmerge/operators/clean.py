"""Row cleaning: blank keys, bot rows and orphans.

Each cleaner returns a :class:`Split` of the rows kept and the rows removed,
so the removed rows can be counted, reconciled or written to a quarantine
instead of silently disappearing. Both halves are lazy filters over the same
input, so the split costs no extra shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardmerge.functions.expressions import is_bot_id, keep_unless
from shardmerge.sources.tables import SHARD_COLUMN


@dataclass
class Split:
    kept: DataFrame
    dropped: DataFrame


def split_on(rows: DataFrame, removed: Column) -> Split:
    """Rows where ``removed`` is true go; NULL counts as false, as in a
    SQL ``DELETE ... WHERE``."""
    return Split(rows.where(keep_unless(removed)), rows.where(removed))


def drop_blank_keys(rows: DataFrame, col: str, only=None) -> Split:
    """Remove rows whose key is the empty text ``''``; NULL keys stay.

    ``only`` optionally restricts the removal to rows matching a condition
    (for example the secondary side of a pair).
    """
    removed = F.col(col) == F.lit("")
    if only is not None:
        removed = removed & only
    return split_on(rows, removed)


def drop_bots(rows: DataFrame, col: str = "player_id") -> Split:
    """Remove bot rows (ids starting with lower-case ``r``); NULL ids stay."""
    return split_on(rows, is_bot_id(F.col(col)))


def drop_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str, scope=(SHARD_COLUMN,)) -> Split:
    """Remove child rows whose non-NULL ``fk`` matches no ``pk`` of the parent
    within the same ``scope`` (by default the same shard).

    This must run on each shard before any merge: after the union, a row
    could find a false parent of the other shard. The parent keys are made
    distinct first, so the left join never multiplies child rows; skew on a
    popular key is split by adaptive execution's skew-join handling.
    """
    keys = parent.where(F.col(pk).isNotNull()).select(*scope, F.col(pk).alias(fk)).distinct().withColumn("_has_parent", F.lit(True))
    marked = child.join(keys, [*scope, fk], "left")
    orphan = F.col(fk).isNotNull() & F.col("_has_parent").isNull()
    cols = child.columns
    return Split(marked.where(~orphan).select(*cols), marked.where(orphan).select(*cols))
