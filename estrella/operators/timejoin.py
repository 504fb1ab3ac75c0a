"""Time-window lookups between two event streams of the same entity.

Questions such as "was there an order of this customer within 24 hours after
the session" or "which was the customer's last session in the 7 days before
the order" join two tables on an entity id and a time band.  A plain join on
the id alone would pair every session of a customer with every order of that
customer, which explodes for a customer who holds a large share of the rows.

Instead both sides are cut into time buckets as wide as the band: each row
of the side being looked *into* is copied into its own bucket and the
neighbouring one, so every band lies inside one ``(id, bucket)`` partition.
The lookup is then a range window over event time inside each partition: no
pairs are materialised, and a hot customer's rows are spread over as many
partitions as the data has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrella.functions.values import seconds_between

# The epoch as a zone-free literal (a Python datetime would become a
# session-zone timestamp).
_EPOCH = "1970-01-01 00:00:00"


def event_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (no time zone)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), c) * 1_000_000).cast("long")


def bucket_of(micros: Column, width_micros: int) -> Column:
    return F.floor(micros / F.lit(width_micros)).cast("long")


def spread(df: DataFrame, micros: str, width_micros: int, direction: int) -> DataFrame:
    """Copy each row into its own time bucket and the next one
    (``direction=+1``) or the previous one (``direction=-1``)."""
    own = bucket_of(F.col(micros), width_micros)
    return df.withColumn("__bucket", F.explode(F.array(own, own + F.lit(direction))))


def place(df: DataFrame, micros: str, width_micros: int) -> DataFrame:
    """Put each row in its own time bucket only."""
    return df.withColumn("__bucket", bucket_of(F.col(micros), width_micros))


def micros_to_ntz(micros) -> Column:
    """``timestamp_ntz`` for microseconds since 1970-01-01 (no time zone)."""
    micros = F.col(micros) if isinstance(micros, str) else micros
    secs = (micros / F.lit(1_000_000)).cast("decimal(20,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def event_instant(c) -> Column:
    """An instant (``timestamp``) for a ``timestamp_ntz`` read as UTC wall
    time, independent of the session time zone; event-time watermarks need
    this type."""
    return F.timestamp_micros(event_micros(c))


def hour_start(c) -> Column:
    """Start of the hour of a ``timestamp_ntz``, as ``timestamp_ntz``."""
    hour = 3_600_000_000
    return micros_to_ntz(F.floor(event_micros(c) / F.lit(hour)) * F.lit(hour))
