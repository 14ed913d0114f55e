"""Scalar column expressions: suffixes, id formats, casts, dates and JSON text."""

from shardmerge.functions.expressions import (
    OFFSET_STEP,
    VOUCHER_CONTENT,
    VOUCHER_TITLE,
    epoch_millis,
    is_bot_id,
    keep_unless,
    leading_integer,
    loose_name_key,
    plus_days,
    plus_months,
    sequential_id,
    server_suffix,
    truncated,
    voucher_attachment,
)
from shardmerge.functions.jsonarray import (
    array_body,
    concat_bodies,
    element_count,
    info_state,
    is_json_array,
    usable_entries,
    wrap_body,
)

__all__ = [
    "OFFSET_STEP",
    "VOUCHER_CONTENT",
    "VOUCHER_TITLE",
    "array_body",
    "concat_bodies",
    "element_count",
    "epoch_millis",
    "info_state",
    "is_bot_id",
    "is_json_array",
    "keep_unless",
    "leading_integer",
    "loose_name_key",
    "plus_days",
    "plus_months",
    "sequential_id",
    "server_suffix",
    "truncated",
    "usable_entries",
    "voucher_attachment",
    "wrap_body",
]
