"""Column expressions used across the models.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing runs in a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Text time layouts of the landed extracts.  Single pattern letters accept
# one- or two-digit fields, so "2023-12-5 9:07" equals "2023-12-05 09:07".
MINUTE_PATTERN = "yyyy-M-d H:m"
SECOND_PATTERN = "yyyy-M-d H:m:s"

# The same layouts as a regular expression, for validation without parsing.
# Fields longer than these fail, as do times with parts missing.
MINUTE_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
SECOND_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
TEXT_TIME_REGEX = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: Column) -> Column:
    """Round to two decimals, halves away from zero.

    Computed in doubles as sign(x) * floor(|x| * 100 + 0.5 + 1e-6) / 100, so a
    value such as 1.005, stored as 1.00499999..., still rounds up as written.
    Adding 0.0 turns a negative zero into zero.
    """
    x = _col(x)
    return F.signum(x) * F.floor(F.abs(x) * 100.0 + 0.5 + 1e-6) / 100.0 + 0.0


def cap(x: Column, hi: float = 100.0) -> Column:
    """min(hi, x); the caller must default NULL inputs first."""
    return F.least(F.lit(float(hi)), _col(x))


def clamp(x: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    return F.least(F.lit(float(hi)), F.greatest(F.lit(float(lo)), _col(x)))


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def band(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching rule wins; a NULL test matches nothing."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def strict_cast(c: Column | str, data_type: DataType | str, what: str = "value") -> Column:
    """Cast, failing the run on a value that does not convert (NULL stays NULL)."""
    c = _col(c)
    failed = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot cast {what}: "), c.cast("string"))))
    return F.coalesce(c.try_cast(data_type), failed.cast(data_type))


def parse_text_time(c: Column | str, seconds: bool, what: str = "time") -> Column:
    """Parse landed text time as UTC, failing the run on unreadable text.

    The text is parsed once; only when that yields NULL for non-NULL text is
    the error branch evaluated.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(SECOND_PATTERN if seconds else MINUTE_PATTERN))
    failed = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)))
    return F.coalesce(parsed, failed.cast("timestamp"))


def try_parse_text_time(c: Column | str, seconds: bool) -> Column:
    """Parse landed text time as UTC; NULL when the text does not read."""
    parsed = F.try_to_timestamp(_col(c), F.lit(SECOND_PATTERN if seconds else MINUTE_PATTERN))
    return F.when(_col(c).rlike(SECOND_REGEX if seconds else MINUTE_REGEX), parsed)


def reads_as_text_time(c: Column | str) -> Column:
    """The text has the year-month-day hour:minute[:second] layout."""
    return _col(c).rlike(TEXT_TIME_REGEX)


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("DAY", start, end)
