"""DataFrame -> DataFrame building blocks used by the jobs."""

from claimlake.operators.joins import attach_by_key
from claimlake.operators.transforms import (
    add_load_date,
    cast_columns,
    dedupe_rows,
    explode_array,
    fill_nulls,
    filter_period,
    flatten_structs,
    hash_columns,
    reshape_columns,
    scrub_text,
    select_columns,
)

__all__ = [
    "add_load_date",
    "attach_by_key",
    "cast_columns",
    "dedupe_rows",
    "explode_array",
    "fill_nulls",
    "filter_period",
    "flatten_structs",
    "hash_columns",
    "reshape_columns",
    "scrub_text",
    "select_columns",
]
