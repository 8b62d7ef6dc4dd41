"""Column expressions: bucketing, status classes, guarded ratios and flag parsing.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven work-state flags, in export order.
FLAG_COLUMNS = ["logins", "started", "completed", "created", "canceled", "day_state", "biweek_state"]

ERROR_STATUS = 400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def five_minute_bucket(ts: str | Column, width: str = "5 minutes") -> Column:
    """Floor a timestamp to the start of its left-closed bucket, keeping its type.

    ``window`` keeps ``timestamp_ntz`` as it is, unlike ``date_trunc`` which converts to a
    zoned timestamp.
    """
    return F.window(_col(ts), width).start


def is_error(status: str | Column = "status") -> Column:
    """True for error responses: status 400 and above."""
    return _col(status) >= F.lit(ERROR_STATUS)


def status_class(status: str | Column = "status") -> Column:
    """'error' for status 400 and above, otherwise 'normal'."""
    return F.when(is_error(status), F.lit("error")).otherwise(F.lit("normal"))


def count_measure(c: str | Column) -> Column:
    """A count measure with null replaced by 0."""
    return F.coalesce(_col(c), F.lit(0)).cast("long")


def double_measure(c: str | Column) -> Column:
    """A double measure with null and NaN replaced by 0."""
    return F.coalesce(F.nanvl(_col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 (or either side is null)."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


# Text that reads as a decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def parse_flag(c: str | Column) -> Column:
    """Read a text flag as a boolean that is never null.

    After trimming, 'true' or 'false' in any case are read as such; text that reads as a
    decimal number is true when it is not 0; null, empty or any other text is false.
    """
    t = F.lower(F.trim(_col(c)))
    return (
        F.when(t == "true", F.lit(True))
        .when(t == "false", F.lit(False))
        .when(t.rlike(DECIMAL_PATTERN), t.cast("double") != 0)
        .otherwise(F.lit(False))
    )
