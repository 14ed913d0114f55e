"""Chat rendering after collapsing cumulative snapshots.

Chat services often log a conversation again after every turn, so the log holds
each prefix of it as a conversation of its own. Rolling hashes of turn prefixes
find logged conversations that begin, or equal, another one; only the longest
are rendered. All steps are joins, aggregations and windows over blocks of
turns, so a conversation with very many turns is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardmerge.llm.frames import saved

BLOCK_TURNS = 256  # turns of one window and of one rendered part



def _hashed_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with two hashes of the turn's place, role and text."""
    cleaned = turns.select(
        F.col("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), F.lower(F.trim(F.coalesce("role", F.lit("")))).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = cleaned.where("conv_id IS NOT NULL").distinct().withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    return placed.withColumn("a", F.xxhash64("turn", "role", "text").cast("decimal(38,0)")).withColumn("b", F.xxhash64("text", "role", "turn", F.lit(1)).cast("decimal(38,0)"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of each conversation that is no proper prefix of another.

    Of conversations with the same turns, the one with the least conv_id stays.
    """
    hashed = _hashed_turns(turns)
    blocks = hashed.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = saved(blocks.groupBy("conv_id").agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b")))
    equal = totals.groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    # prefix sums in two steps: the blocks before a turn's block, then the turns before it in the block
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv_id", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in ("n", "a", "b")])
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.select("conv_id", "block", F.count("*").over(within).alias("n"), F.sum("a").over(within).alias("a"), F.sum("b").over(within).alias("b"))
    prefixes = running.join(starts, ["conv_id", "block"]).select("conv_id", *[(F.col(c) + F.col(f"{c}0")).cast("long" if c == "n" else "decimal(38,0)").alias(c) for c in ("n", "a", "b")])
    proper = prefixes.join(totals.select("conv_id", F.col("n").alias("whole")), "conv_id").where("n < whole").select("n", "a", "b").distinct()
    keys = [F.col(f"l.{c}").cast("decimal(38,0)") == F.col(f"r.{c}").cast("decimal(38,0)") for c in ("n", "a", "b")]
    return equal.alias("l").join(proper.alias("r"), keys, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Chat text of the longest conversations: conv_id, part, n_turns, text.

    ``turns`` has conv_id, turn, role and text. Turns come in order of their
    number; a missing number sorts first, and repeated rows count once. Each turn
    is written as ``<|role|>``, a line break, its text and ``<|end|>``. A null text
    is empty, and a null role is written as ``user``. Text that looks like a
    marker is broken up by a space. Parts hold the turns of one span of
    ``BLOCK_TURNS`` numbers, so that no row grows without bound. Rows without
    conv_id are left out.
    """
    kept = saved(longest_conversations(turns))
    role = F.when(F.col("role") == "", "user").otherwise(F.regexp_replace("role", r"[|<>]", ""))
    text = F.concat(F.lit("<|"), role, F.lit("|>\n"), F.replace(F.trim("text"), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))
    chosen = _hashed_turns(turns).select("conv_id", "block", "turn", "role", "text").join(kept, "conv_id", "left_semi")
    parts = chosen.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", text.alias("shown")))).alias("turns"))
    return parts.select("conv_id", F.col("block").alias("part"), F.size("turns").alias("n_turns"), F.array_join("turns.shown", "").alias("text"))


def chat_texts(spark: SparkSession, location: str) -> DataFrame:
    """Rendered text of every logged conversation that no longer one contains."""
    return render_conversations(spark.read.parquet(f"{location}/conversations.parquet"))
