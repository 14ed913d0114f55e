"""Per-table merge policies.

A policy list is an ordered list of rules; the first rule whose matcher
accepts a table name decides the table's policy. :data:`PRESET` is the rule
list of the game-server merge this library was built for.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Policy names.
DROP_BLANK_SECONDARY = "drop_blank_b"
KEEP_PRIMARY = "keep_primary"
FOLD_LATEST = "fold_latest"
RESET = "reset"
OFFSET_KEYS = "offset_keys"
OFFSET_REFERENCES = "offset_references"
RENAME_SECONDARY = "rename_secondary"
NOTIFY = "notify"
DROP_BLANK_BOTH = "drop_blank_both"
RENAME_BOTH = "rename_both"
DROP_BOTS = "drop_bots"
APPEND = "append"


@dataclass(frozen=True)
class Rule:
    policy: str
    names: tuple = ()
    contains: tuple = ()

    def matches(self, table: str) -> bool:
        return table in self.names or any(part in table for part in self.contains)

    def condition(self, col: Column) -> Column:
        terms = [col.isin(*self.names)] if self.names else []
        terms += [col.contains(part) for part in self.contains]
        return reduce(lambda a, b: a | b, terms)


# The preset rule list, in matching order: table names and name fragments
# with the policy they receive. Anything unmatched is appended.
PRESET = (
    Rule(DROP_BLANK_SECONDARY, names=("player_newbie", "guaji")),
    Rule(KEEP_PRIMARY, names=("sequence",)),
    Rule(FOLD_LATEST, names=("money_tree_reward",)),
    Rule(RESET, names=("sell_item_price", "arena", "player_rename"), contains=("rank", "tong_battle")),
    Rule(OFFSET_KEYS, names=("auction_item", "master_relation", "auction_item_log", "yunying_time")),
    Rule(OFFSET_REFERENCES, names=("master_daily_target", "master_graduate_target")),
    Rule(RENAME_SECONDARY, names=("player",)),
    Rule(NOTIFY, names=("letters", "letters_player")),
    Rule(DROP_BLANK_BOTH, names=("letters_last_check",)),
    Rule(RENAME_BOTH, names=("tong",)),
    Rule(DROP_BOTS, names=("title_fight",)),
)


def policy_for(table: str, rules=PRESET) -> str:
    """First matching policy for one table name (driver-side, for planning)."""
    for rule in rules:
        if rule.matches(table):
            return rule.policy
    return APPEND


def policy_column(name: Column, rules=PRESET) -> Column:
    """The same decision as a column expression, for a table of table names."""
    expr = None
    for rule in rules:
        cond = rule.condition(name)
        expr = F.when(cond, F.lit(rule.policy)) if expr is None else expr.when(cond, F.lit(rule.policy))
    return expr.otherwise(F.lit(APPEND))


def assign_policies(tables: DataFrame, name_col: str = "table_name", rules=PRESET) -> DataFrame:
    return tables.select(F.col(name_col), policy_column(F.col(name_col), rules).alias("policy"))
