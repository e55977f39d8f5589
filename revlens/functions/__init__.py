"""Column helpers shared by all models: rounding, caps, bands and time parsing."""

from revlens.functions.columns import (
    band,
    cap,
    clamp,
    flag,
    month_start,
    parse_text_time,
    r2,
    strict_cast,
    utc_date,
    whole_days_between,
)

__all__ = [
    "band",
    "cap",
    "clamp",
    "flag",
    "month_start",
    "parse_text_time",
    "r2",
    "strict_cast",
    "utc_date",
    "whole_days_between",
]
