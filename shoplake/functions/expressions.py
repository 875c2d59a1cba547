"""Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schemas import COMPLETED_STATUSES

# ISO-8601 local date-time: a date, 'T' or a space, hours and minutes, optional seconds
# with an optional fraction.  Anchored with \z because Java's $ accepts a final newline.
ISO_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

# Shape of a usable e-mail address, matched ignoring case over the whole text:
# local part of letters, digits or ._%+-, an at sign, a domain of letters, digits, dots
# or hyphens, a dot and a top-level domain of two or more letters.
EMAIL_PATTERN = r"(?i)^[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Trim spaces, then lower-case."""
    return F.lower(F.trim(_col(c)))


def parse_timestamp(c) -> Column:
    """ISO-8601 local date-time text to a timestamp; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_LOCAL_DATETIME), c.try_cast("timestamp"))


def valid_email(c) -> Column:
    """True when the text, as stored, has the shape of an e-mail address."""
    return _col(c).rlike(EMAIL_PATTERN)


def safe_divide(num, den) -> Column:
    """num / den as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def completed(status="status") -> Column:
    """An order counts as revenue when it is confirmed, shipped or delivered."""
    return _col(status).isin(*COMPLETED_STATUSES)


def elapsed_minutes_whole_seconds(start, end) -> Column:
    """Minutes between two times after cutting each to whole seconds."""
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / 60.0


def elapsed_minutes_exact(start, end) -> Column:
    """Minutes between two times, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 60_000_000.0


def elapsed_days_exact(start, end) -> Column:
    """Days between two times as a fraction, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 86_400_000_000.0


def cents(c) -> Column:
    """A decimal amount with two places as a whole number of cents."""
    return (_col(c) * 100).cast("decimal(38,0)")


def round_quotient(num, den, places: int, precision: int = 18) -> Column:
    """Exact num / den rounded half away from zero to `places` decimals.

    `num` and `den` must be integral (cents, micros, counts).  The rounding is done in
    exact decimal integer arithmetic, so neither floating point nor an intermediate
    rounding step can move the result.  Gives decimal(precision, places); NULL when the
    divisor is 0 or NULL.
    """
    scale = F.lit(10 ** places).cast("decimal(20,0)")
    n = (_col(num).cast("decimal(38,0)") * scale).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    d = F.when(d != 0, d)
    a = (F.abs(n) * 2 + d).cast("decimal(38,0)")
    b = (d * 2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed / scale).cast(f"decimal({precision},{places})")


def band_by_threshold(c, bands: Sequence[tuple[object, str]], default: str) -> Column:
    """First label whose lower bound the value reaches; NULL and the rest get `default`."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        expr = F.when(c >= bound, label) if expr is None else expr.when(c >= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


# Lifetime value tiers: at least 1000 platinum, 500 gold, 100 silver, else bronze.
CUSTOMER_TIERS = [(1000, "platinum"), (500, "gold"), (100, "silver")]


def customer_tier(c) -> Column:
    return band_by_threshold(c, CUSTOMER_TIERS, "bronze")


def truncate_to_period(c, period: str = "day") -> Column:
    """First date of the day, week, month, quarter or year that holds the time."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return F.date_trunc(period, _col(c)).cast("date")


def calendar_parts(c) -> list[Column]:
    """Calendar attributes of a date: ISO week, weekday 0 = Sunday, padded English names."""
    d = _col(c)
    dow = F.dayofweek(d) - 1
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (F.dayofmonth(d) == 1).alias("is_first_of_month"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.date_format(d, "yyyy-'Q'Q").alias("year_quarter"),
    ]
