"""Column expressions on row values, all built-in Spark functions.

They stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order times are text in exactly this layout.
STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time.

    Anything else (null, blank, other layouts, impossible dates such as month
    13 or 30 February) gives null.  The verdict depends on the value alone.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def month_start(c) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(_col(c).cast("date"), "month")


def required_key(c: str, table: str) -> Column:
    """The key column, raising an error that names table and column on null."""
    col = F.col(c)
    return F.when(
        col.isNull(),
        F.raise_error(F.lit(f"null {c} in {table}: a dimension id may not be null")),
    ).otherwise(col).cast("long")


def normalised_label(c) -> Column:
    """Trim edge blanks and lower-case; null stays null."""
    return F.lower(F.trim(_col(c)))


def source_group(c) -> Column:
    """Acquisition source group of a web session.

    ``unknown`` for null; for an ``http://`` or ``https://`` source its host
    (the text after ``//`` up to the next ``/``, ``?`` or the end),
    lower-cased; otherwise the source as given.
    """
    c = _col(c)
    host = F.lower(F.regexp_extract(c, r"^https?://([^/?]*)", 1))
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(c.rlike(r"^https?://"), host)
        .otherwise(c)
    )


def money(c) -> Column:
    """Amount rounded to the cent as ``decimal(18,2)``."""
    return _col(c).cast("decimal(18,2)")


def cents_sum(c) -> Column:
    """Sum of amounts exact to the cent, as ``decimal(18,2)``."""
    return F.sum(money(c)).cast("decimal(18,2)")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds (fraction kept) for ``timestamp_ntz``
    values, computed from the interval's fields so no time zone is involved."""
    d = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), d).cast("double") * 86400
        + F.extract(F.lit("HOUR"), d).cast("double") * 3600
        + F.extract(F.lit("MINUTE"), d).cast("double") * 60
        + F.extract(F.lit("SECOND"), d).cast("double")
    )
