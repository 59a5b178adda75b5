"""Time rules: the change window, rounding to the warehouse's whole seconds, ISO text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def change_window_start(as_of, lookback_days: int = 1) -> dt.datetime:
    """Midnight at the start of the day ``lookback_days`` before ``as_of``.

    A run on 2024-01-30 selects rows changed at or after 2024-01-29 00:00:00, so a six-hourly
    schedule picks up every change four to eight times.
    """
    return dt.datetime.combine(_as_date(as_of) - dt.timedelta(days=lookback_days), dt.time())


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def round_to_second(c) -> Column:
    """Round a TIMESTAMP_NTZ to the nearest whole second, half up; NULL stays NULL.

    Computed on the zone-less wall time, so the session time zone cannot shift it.
    """
    c = _col(c)
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    frac = F.pmod(micros, F.lit(1_000_000))
    delta = F.when(frac >= 500_000, F.lit(1_000_000) - frac).otherwise(-frac)
    return F.timestamp_add("MICROSECOND", delta, c)


def iso_timestamp_text(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus six fractional digits, the fraction left out when zero."""
    text = F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


def iso_date_text(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_format(df: DataFrame) -> DataFrame:
    """Render every date and timestamp column of ``df`` as ISO-8601 text."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(iso_timestamp_text(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(iso_date_text(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def audit_timestamps(df: DataFrame, columns, run_ts) -> DataFrame:
    """Fill the audit columns ``columns`` with the run time, as a database default would."""
    stamp = ntz_literal(run_ts)
    return df.withColumns({c: stamp for c in columns})
