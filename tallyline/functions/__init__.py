"""Column expressions used by the jobs: splitting, parsing, routing, formatting."""

from tallyline.functions.fields import (
    epoch_millis_hour,
    epoch_millis_to_timestamp,
    field,
    field_count,
    first_failure,
    has_one_digit,
    is_blank,
    is_decimal,
    is_integer,
    key_hash_bucket,
    parse_decimal,
    parse_integer,
    parse_track_time,
    split_fields,
    truncate_to_hour,
    tsv_line,
)

__all__ = [
    "epoch_millis_hour",
    "epoch_millis_to_timestamp",
    "field",
    "field_count",
    "first_failure",
    "has_one_digit",
    "is_blank",
    "is_decimal",
    "is_integer",
    "key_hash_bucket",
    "parse_decimal",
    "parse_integer",
    "parse_track_time",
    "split_fields",
    "truncate_to_hour",
    "tsv_line",
]
