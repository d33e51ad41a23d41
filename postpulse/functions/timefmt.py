"""Render UTC timestamps as the text forms the platform serves and publishes.

The session must run in UTC (see ``postpulse.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.text import col_


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts) % F.lit(1_000_000)


def _fraction_if_any(ts: Column) -> Column:
    return F.when(_micros(ts) != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit(""))


def space_iso_utc(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS+00:00', with '.ffffff' after the seconds when fractional."""
    ts = col_(c)
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), _fraction_if_any(ts), F.lit("+00:00"))


def iso_utc_micros(c: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff+00:00', always with six fraction digits."""
    return F.concat(F.date_format(col_(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_utc_z(c: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.ffffff]Z': six fraction digits only when not zero."""
    ts = col_(c)
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_if_any(ts), F.lit("Z"))


def date_folders(c: str | Column) -> dict[str, Column]:
    """Zero-padded year, month and day strings of a UTC timestamp."""
    ts = col_(c)
    return {"year": F.date_format(ts, "yyyy"), "month": F.date_format(ts, "MM"),
            "day": F.date_format(ts, "dd")}
