"""Table merge rules, applied per merge unit.

Each rule reads one shard table, tags its rows with their merge unit and
returns a :class:`Merged`: the merged rows (unit columns followed by the
table's own columns), plus the rows it removed and the rows it generated, so
every output row can be accounted for. Rules are lazy; nothing runs until a
sink or a check asks for rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmerge.functions.expressions import loose_name_key
from shardmerge.operators.clean import drop_blank_keys, drop_bots, drop_orphans
from shardmerge.operators.collisions import suffix_colliding_guilds, suffix_repeated_names
from shardmerge.operators.keys import offset_by_position, tag_source
from shardmerge.operators.notices import voucher_deliveries, voucher_letters
from shardmerge.operators.pool import Fold, fold_pools, latest_rows
from shardmerge.operators.rows import append_rows, update_where
from shardmerge.plans import policies as P
from shardmerge.plans.topology import AS_OF, POSITION, Membership
from shardmerge.sources.tables import SHARD_COLUMN, Shards


@dataclass
class Merged:
    out: DataFrame
    dropped: DataFrame | None = None
    generated: DataFrame | None = None
    side: DataFrame | None = None


def _finish(df: DataFrame, unit, cols) -> DataFrame:
    return df.select(*unit, *cols)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


def merge_players(shards: Shards, m: Membership, loose: bool = False) -> Merged:
    """Players of every shard of the unit; players of later shards whose name
    repeats get the server suffix (see :func:`suffix_repeated_names`)."""
    t = shards.table("player")
    rows = m.attach(t)
    key = loose_name_key if loose else (lambda c: c)
    renamed = suffix_repeated_names(rows, m.unit, key=key)
    return Merged(_finish(renamed, m.unit, t.columns), side=renamed)


def merge_guilds(shards: Shards, m: Membership) -> Merged:
    """Guilds with colliding names suffixed on every side and later shards'
    owner names suffixed when an earlier shard already uses them."""
    t = shards.table("tong")
    tagged = suffix_colliding_guilds(m.attach(t), m.unit)
    return Merged(_finish(tagged, m.unit, t.columns), side=tagged)


def guild_collisions(shards: Shards, m: Membership) -> DataFrame:
    """Tagged guild rows with ``_name_collides`` computed on original names."""
    return suffix_colliding_guilds(m.attach(shards.table("tong")), m.unit)


def merge_letters(shards: Shards, m: Membership, title=None, content=None) -> Merged:
    """All letters of the unit's shards plus one voucher letter per shard."""
    t = shards.table("letters")
    kwargs = {k: v for k, v in (("title", title), ("content", content)) if v is not None}
    generated = voucher_letters(m.df, m.unit, **kwargs)
    out = append_rows(_finish(m.attach(t), m.unit, t.columns), generated)
    return Merged(out, generated=generated)


def merge_inbox(shards: Shards, m: Membership) -> Merged:
    """Inbox rows without blank recipients, plus the voucher deliveries."""
    t = shards.table("letters_player")
    split = drop_blank_keys(m.attach(t), "player_id")
    generated = voucher_deliveries(guild_collisions(shards, m), m.unit)
    out = append_rows(_finish(split.kept, m.unit, t.columns), generated)
    return Merged(out, dropped=split.dropped, generated=generated)


def fold_prize_pool(shards: Shards, m: Membership) -> Merged:
    """Position 0's prize-pool rows, its latest row folded with the other
    shards' latest pools; the other shards' rows are dropped.

    ``side`` holds the fold report (shards skipped and why).
    """
    t = shards.table("money_tree_reward")
    fold: Fold = fold_pools(latest_rows(t), m)
    rows = m.attach(t)
    primary = rows.where(F.col(POSITION) == 0)
    update = fold.folded.where(F.col("changed")).select(
        *m.unit, "id", F.col("pool").alias("_new_pool"), F.col("info").alias("_new_info")
    )
    joined = primary.join(update, [*m.unit, "id"], "left")
    hit = F.col("_new_info").isNotNull()
    folded = update_where(joined, hit, {"pool": F.col("_new_pool"), "info": F.col("_new_info")})
    out = folded.select(*m.unit, *t.columns)
    return Merged(out, dropped=rows.where(F.col(POSITION) > 0), side=fold.skipped)


def merge_offset(shards: Shards, m: Membership, table: str, col: str) -> Merged:
    """Ids (or references to ids) of shard k moved up by k × 20,000,000."""
    t = shards.table(table)
    return Merged(_finish(offset_by_position(m.attach(t), col), m.unit, t.columns))


def merge_title_fight(shards: Shards, m: Membership) -> Merged:
    """Leaderboards without bot rows on every side."""
    t = shards.table("title_fight")
    split = drop_bots(m.attach(t))
    return Merged(_finish(split.kept, m.unit, t.columns), dropped=split.dropped)


def append(shards: Shards, m: Membership, table: str) -> Merged:
    """Plain bag union of the unit's shards."""
    t = shards.table(table)
    return Merged(_finish(m.attach(t), m.unit, t.columns))


def merge_fashion(shards: Shards, m: Membership, clean_orphans: bool = False) -> Merged:
    """Fashion rows appended; with ``clean_orphans`` each shard is first cleaned
    against its own players, so a merge cannot give an orphan a false parent."""
    t = shards.table("player_fashion")
    if not clean_orphans:
        return append(shards, m, "player_fashion")
    split = drop_orphans(t, shards.table("player"), "player_id", "id")
    kept = _finish(m.attach(split.kept), m.unit, t.columns)
    return Merged(kept, dropped=m.attach(split.dropped))


def merge_accounts(shards: Shards, m: Membership, tag: bool = False) -> Merged:
    """Accounts appended; with ``tag`` each row carries its source server in a
    ``server_id`` column after the username, so equal usernames coexist."""
    t = shards.table("account")
    rows = _finish(m.attach(t), m.unit, t.columns)
    if tag:
        rows = tag_source(rows, after="username")
    return Merged(rows)


def keep_primary(shards: Shards, m: Membership, table: str) -> Merged:
    t = shards.table(table)
    rows = m.attach(t)
    return Merged(_finish(rows.where(F.col(POSITION) == 0), m.unit, t.columns), dropped=rows.where(F.col(POSITION) > 0))


def reset(shards: Shards, m: Membership, table: str) -> Merged:
    """Empty table with the input's schema; every input row is dropped."""
    t = shards.table(table)
    rows = m.attach(t)
    return Merged(_finish(_empty_like(rows), m.unit, t.columns), dropped=rows)


def drop_blank(shards: Shards, m: Membership, table: str, secondary_only: bool) -> Merged:
    t = shards.table(table)
    only = (F.col(POSITION) > 0) if secondary_only else None
    split = drop_blank_keys(m.attach(t), "player_id", only=only)
    return Merged(_finish(split.kept, m.unit, t.columns), dropped=split.dropped)


@dataclass
class Options:
    """Opt-in rules and template parameters of a whole-database merge."""

    clean_fashion_orphans: bool = False
    tag_accounts: bool = False
    loose_names: bool = False
    title: str | None = None
    content: str | None = None


def apply_policy(policy: str, table: str, shards: Shards, m: Membership, options: Options = Options()) -> Merged:
    """Merge one table by its policy."""
    if policy == P.RENAME_SECONDARY:
        return merge_players(shards, m, loose=options.loose_names)
    if policy == P.RENAME_BOTH:
        return merge_guilds(shards, m)
    if policy == P.NOTIFY:
        if table == "letters":
            return merge_letters(shards, m, options.title, options.content)
        return merge_inbox(shards, m)
    if policy == P.FOLD_LATEST:
        return fold_prize_pool(shards, m)
    if policy == P.OFFSET_KEYS:
        return merge_offset(shards, m, table, "id")
    if policy == P.OFFSET_REFERENCES:
        return merge_offset(shards, m, table, "rid")
    if policy == P.DROP_BOTS:
        return merge_title_fight(shards, m)
    if policy == P.KEEP_PRIMARY:
        return keep_primary(shards, m, table)
    if policy == P.RESET:
        return reset(shards, m, table)
    if policy == P.DROP_BLANK_SECONDARY:
        return drop_blank(shards, m, table, secondary_only=True)
    if policy == P.DROP_BLANK_BOTH:
        return drop_blank(shards, m, table, secondary_only=False)
    if table == "player_fashion":
        return merge_fashion(shards, m, clean_orphans=options.clean_fashion_orphans)
    if table == "account":
        return merge_accounts(shards, m, tag=options.tag_accounts)
    return append(shards, m, table)


__all__ = ["AS_OF", "Merged", "Options", "apply_policy", "SHARD_COLUMN"]
