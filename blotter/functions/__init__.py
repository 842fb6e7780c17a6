"""Column expressions shared by the jobs; all are built-in Spark functions."""

from blotter.functions.incidents import (
    OCCURRENCE_FORMAT,
    delay_days,
    flag_to_label,
    flag_to_string,
    hour_of_day,
    keyed_fraction_below,
    normalize_text,
    occurrence_time,
    percent,
    safe_ratio,
)
