"""Column-level building blocks. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay thresholds, in minutes, that the reports and the model use: a departure is "delayed" over
# 20 minutes in the counts, over 0 minutes in the airport rankings, and "long" over 40 for the model.
DELAY_THRESHOLD = 20
RANKING_THRESHOLD = 0
LONG_DELAY_THRESHOLD = 40


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_speed(dist: str | Column = "dist", duration: str | Column = "crselapsedtime") -> Column:
    """Miles per scheduled hour: dist / (duration / 60), NULL when the duration is 0."""
    return F.try_divide(col(dist).cast("double"), col(duration) / F.lit(60.0))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true; NULL counts as false."""
    return F.count_if(condition)


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def delay_label(delay: str | Column = "depdelaymins", threshold: float = LONG_DELAY_THRESHOLD) -> Column:
    """1.0 when the delay is over ``threshold``, else 0.0 (a NULL delay is 0.0)."""
    return F.when(col(delay) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def checked_index(text: str | Column, low: int, high: int, what: str) -> Column:
    """int(text) - 1 as a double, failing the job when int(text) is outside [low, high]."""
    value = col(text).try_cast("int")
    return (
        F.when(value.between(low, high), value - F.lit(1))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} out of range {low}..{high}: "), F.coalesce(col(text), F.lit("NULL")))))
        .cast("double")
    )


def truncated(c: str | Column) -> Column:
    """A clock time truncated toward zero (800.9 becomes 800.0); HHMM is kept as is.

    Any double works: from 2**53 on, a double is whole already.
    """
    value = col(c).cast("double")
    return F.when(F.abs(value) < F.lit(2.0**53), value - value % F.lit(1.0)).otherwise(value)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation: population covariance over the product of population deviations.

    NULL (never NaN, never an error) when fewer than 2 rows remain or either side is constant: the
    deviation product is then 0 and ``try_divide`` gives NULL. Spark's ``corr`` would raise a division
    by zero in ANSI mode. Callers mask x and y to the rows where both are present.
    """
    x, y = col(x), col(y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def unit_interval(seed: int, salt: str, columns: list[str]) -> Column:
    """A repeatable draw in [0, 1) from the row's values, independent of partitioning.

    Rows with equal values share a draw. Different salts give independent draws.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / F.lit(86400)).cast("int"))
