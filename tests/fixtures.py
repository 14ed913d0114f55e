"""Small shard databases built by the tests, written as Parquet folders.

Values are made up for the tests; columns a test does not set get a default
(timestamps) or NULL.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

TS = dt.datetime(2024, 1, 31, 10, 11, 12)

SCHEMAS = {
    "merge_plan": "secondary_server bigint, primary_server int, stage int, planned_at timestamp_ntz",
    "player": "shard_id int, id string, name string, server_id int, level int, vip int, created_at timestamp_ntz, last_login timestamp_ntz",
    "tong": "shard_id int, id bigint, name string, owner_id string, owner_name string, members int, created_at timestamp_ntz",
    "letters": "shard_id int, id bigint, letter_type int, created_at timestamp_ntz, title string, content string, item_type int, attach string, level_limit int, start_time timestamp_ntz, end_time timestamp_ntz, player_ids string, sender int",
    "letters_player": "shard_id int, player_id string, letter_id bigint, status int, expire timestamp_ntz",
    "money_tree_reward": "shard_id int, id string, pool double, info string",
    "master_relation": "shard_id int, id bigint, master_id string, apprentice_id string, created_at timestamp_ntz",
    "master_daily_target": "shard_id int, rid bigint, target int, progress int, updated_at timestamp_ntz",
    "title_fight": "shard_id int, player_id string, power bigint, title int, updated_at timestamp_ntz",
    "wealth": "shard_id int, id string, player_id string, wealth_id int, gold int, time_id int, create_time timestamp_ntz",
    "player_fashion": "shard_id int, player_id string, fashion_id int, obtained_at timestamp_ntz, expire_at timestamp_ntz",
    "account": "shard_id int, username string, channel string, created_at timestamp_ntz",
}

_DEFAULTS = {"created_at": TS, "obtained_at": TS, "updated_at": TS, "create_time": TS, "expire": TS,
             "start_time": TS, "end_time": TS, "planned_at": TS, "level": 1, "vip": 0, "members": 1,
             "stage": 1, "status": 1, "letter_type": 1, "item_type": 0, "attach": "[]", "level_limit": 0,
             "player_ids": "", "sender": 0, "title": "t", "content": "c", "power": 1, "target": 1,
             "progress": 1, "wealth_id": 1, "gold": 1, "time_id": 1, "fashion_id": 1, "master_id": "m",
             "apprentice_id": "a"}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def frame(spark, name: str, rows):
    schema = schema_of(name)
    def default(field):
        value = _DEFAULTS.get(field.name)
        if isinstance(value, str) and not isinstance(field.dataType, T.StringType):
            return 1
        return value

    full = []
    for r in rows:
        full.append(tuple(r[f.name] if f.name in r else default(f) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def build_location(spark, folder: str, tables: dict, plan=((3, 1),)) -> str:
    """Write every shard table (empty unless given) and the plan under ``folder``."""
    for name in SCHEMAS:
        if name == "merge_plan":
            rows = [{"secondary_server": s, "primary_server": p} for s, p in plan] if not isinstance(plan, list) or not plan or not isinstance(plan[0], dict) else plan
        else:
            rows = tables.get(name, [])
        frame(spark, name, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
