"""Column functions: JSON paths, validity, casts, dates and text comparison."""

from feedwright.functions.casts import cast_failed, to_boolean, to_type
from feedwright.functions.dates import epoch_datetime, legacy_epoch_datetime, millis_between
from feedwright.functions.json import (
    is_valid_document,
    json_list,
    json_record,
    json_scalar,
    json_scalars,
    list_length,
    list_shape,
    parse_document,
    strip_bom,
)
from feedwright.functions.text import conditional_key, fold, trimmed_length

__all__ = [
    "cast_failed",
    "conditional_key",
    "epoch_datetime",
    "fold",
    "is_valid_document",
    "json_list",
    "json_record",
    "json_scalar",
    "json_scalars",
    "legacy_epoch_datetime",
    "list_length",
    "list_shape",
    "millis_between",
    "parse_document",
    "strip_bom",
    "to_boolean",
    "to_type",
    "trimmed_length",
]
