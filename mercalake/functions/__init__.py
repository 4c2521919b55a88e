"""Column expressions shared by the jobs. All run inside whole-stage code generation."""

from mercalake.functions.dates import (
    epoch_days_to_date,
    epoch_micros_to_timestamp,
    epoch_millis_to_timestamp,
    exact_age,
    ntz,
    utc_date_of_millis,
    year_difference,
)
from mercalake.functions.text import (
    geohash_cell,
    normalized_device,
    person_text_columns,
    regex_columns,
    timestamp_text,
)

__all__ = [
    "epoch_days_to_date", "epoch_micros_to_timestamp", "epoch_millis_to_timestamp",
    "exact_age", "ntz", "utc_date_of_millis", "year_difference",
    "geohash_cell", "normalized_device", "person_text_columns", "regex_columns", "timestamp_text",
]
