"""JSON-array text handling for prize-pool entry lists.

Entry lists are JSON arrays of objects of unknown shape, stored as text.
Merging two lists must keep each element's text exactly, so the arrays are
spliced as text rather than parsed into a schema (parsing into
``array<string>`` re-quotes objects, and variants reorder keys and rewrite
numbers).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardmerge.functions.expressions import col_of

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY = r"(?s)^\s*\[\s*(.*?)\s*\]\s*$"


def is_blank(text) -> Column:
    """Nothing but white space, ideographic spaces included."""
    return col_of(text).rlike(r"(?U)^\s*$")


def is_json_array(text) -> Column:
    """True when the text is exactly one valid JSON array.

    Elements are read as text, so objects may repeat a key. The reader ignores
    what follows the first value; as the first element of a two-element array,
    the text must end where its value does.
    """
    t = col_of(text)
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce(t.rlike(r"^\s*\[") & (F.size(wrapped) == 2), F.lit(False))


def info_state(text) -> Column:
    """'null', 'blank', 'array' or 'invalid'."""
    t = col_of(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(is_blank(t), F.lit("blank"))
        .when(is_json_array(t), F.lit("array"))
        .otherwise(F.lit("invalid"))
    )


def element_count(text) -> Column:
    t = col_of(text)
    return F.when(info_state(t) == "array", F.json_array_length(t)).cast("int")


def usable_entries(text) -> Column:
    """Whether an entry list can be merged: a JSON array, or NULL/blank (= [])."""
    t = col_of(text)
    return t.isNull() | is_blank(t) | is_json_array(t)


def array_body(text) -> Column:
    """The elements' text between the outer brackets ('' for NULL, blank or [])."""
    t = col_of(text)
    return F.when(t.isNull() | is_blank(t), F.lit("")).otherwise(F.regexp_extract(t, _BODY, 1))


def concat_bodies(left, right) -> Column:
    """Join two element texts with ', ', skipping empty ones."""
    a, b = col_of(left), col_of(right)
    return F.concat_ws(", ", F.when(a != "", a), F.when(b != "", b))


def wrap_body(body) -> Column:
    return F.concat(F.lit("["), col_of(body), F.lit("]"))
