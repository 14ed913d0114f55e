"""Column expressions used by the merge rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount added to a secondary server's per-server ids so they leave the
# primary's id range; shard k of a group moves by k times this amount.
OFFSET_STEP = 20_000_000

# Item id and amount of the guild rename voucher attached to the notice letter.
VOUCHER_ITEM_ID = 352107
VOUCHER_AMOUNT = 1
VOUCHER_ITEM_TYPE = 1111

# Default title and body of the rename-voucher letter (the game's own text:
# "Guild rename card" and an apology explaining that guilds with the same name
# were found during the merge and have been given a number suffix).
VOUCHER_TITLE = "帮派改名卡"
VOUCHER_CONTENT = (
    "很抱歉，合服过程中发现同名帮派，为了保障合服的顺利进行，"
    "我们将你们两个帮派名中增加数字号码，为此我们为您赠上【帮派改名卡】。"
)

_EPOCH_TEXT = "1970-01-01 00:00:00"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def server_suffix(name, server) -> Column:
    """``name || '_' || server``; NULL stays NULL (unlike ``concat_ws``)."""
    return F.concat(col_of(name), F.lit("_"), col_of(server).cast("string"))


def sequential_id(server, n) -> Column:
    """Legacy id format: the server number, a zero, then a running number."""
    return F.concat(col_of(server).cast("string"), F.lit("0"), col_of(n).cast("string"))


def leading_integer(text) -> Column:
    """Read text the way a signed-integer cast of a database does.

    Optional leading spaces, an optional sign, then the leading digits; text
    without digits there reads as 0 (``' 12'`` → 12, ``'12x'`` → 12,
    ``'007'`` → 7, ``'x'`` → 0). The result holds up to 38 digits.
    """
    digits = F.regexp_extract(col_of(text), r"^ *([+-]?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))


def truncated(value) -> Column:
    """A number truncated toward zero, NULL counting as 0."""
    return F.coalesce(col_of(value), F.lit(0.0)).cast("long")


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a wall-clock (NTZ) timestamp read as UTC."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), col_of(ts))


def plus_days(ts, days: int) -> Column:
    return col_of(ts) + F.expr(f"INTERVAL {int(days)} DAYS")


def plus_months(ts, months: int) -> Column:
    """Calendar months, keeping the time of day and clamping to the month end."""
    return col_of(ts) + F.expr(f"INTERVAL {int(months)} MONTHS")


def voucher_attachment() -> Column:
    """Attachment text of the rename voucher: ``[{"am":1,"spId":352107}]``."""
    item = F.struct(F.lit(VOUCHER_AMOUNT).alias("am"), F.lit(VOUCHER_ITEM_ID).alias("spId"))
    return F.to_json(F.array(item))


def is_bot_id(player_id) -> Column:
    """Bot players have ids starting with a lower-case ``r``."""
    return col_of(player_id).startswith("r")


def keep_unless(predicate: Column) -> Column:
    """Filter that keeps rows where ``predicate`` is false *or NULL*.

    This is the row set a SQL ``DELETE ... WHERE predicate`` leaves behind.
    """
    return predicate.isNull() | ~predicate


def loose_name_key(name) -> Column:
    """Comparison key for names compared the way a case-insensitive
    collation with trailing-space padding compares them.

    Trailing U+0020 spaces are removed (Spark's ``rtrim`` trims only those)
    and the text is case-folded through upper then lower case, which maps
    ``ß`` to ``ss`` and final sigma to sigma as full case folding does. The
    capital ``ẞ`` is written as ``SS`` between the two, and the dotless ``ı``
    stays apart from ``i``. Accents and full-width forms are left distinct.
    """
    dotless, aside = "\u0131", "\ue131"  # a private character stands in for it
    upper = F.upper(F.translate(F.rtrim(col_of(name)), dotless, aside))
    # lower(upper(x)) alone would be simplified to lower(x), and a final sigma lowered by its place
    folded = F.lower(F.replace(F.replace(upper, F.lit("\u1e9e"), F.lit("SS")), F.lit("\u03a3"), F.lit("\u03c3")))
    return F.translate(folded, aside, dotless)
