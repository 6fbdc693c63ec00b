"""Time expressions over epoch numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds_of_ntz(ts: Column) -> Column:
    """Whole epoch seconds (rounded down) of a TIMESTAMP_NTZ read as UTC.

    ``unix_timestamp`` reads a zone-less timestamp as UTC whatever the
    session time zone is, and cuts a fraction off towards 1970.
    """
    seconds = F.unix_timestamp(ts)
    fraction = F.date_part(F.lit("SECONDS"), ts) - F.second(ts)
    return F.when((seconds <= 0) & (fraction > 0) & (F.year(ts) < 1970), seconds - 1).otherwise(seconds)


def window_start(ts: Column, length: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``length`` units holding ``ts``."""
    return ts - F.pmod(ts, F.lit(length))
