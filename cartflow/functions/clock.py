"""Run-time stamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cartflow.config import RUN_TIME_FORMAT


def run_clock(clock: Column | None = None) -> Column:
    """The time stamp of a run: ``clock`` if given, else the query's start time.

    ``current_timestamp()`` is folded to one value per query, so every row of a
    run carries the same stamp.
    """
    return clock if clock is not None else F.current_timestamp()


def utc_wall_clock(ts: Column) -> Column:
    """``ts`` shifted so that the session renders its UTC wall-clock time.

    A no-op in a UTC session; lets dates, hours and texts be taken in UTC
    whatever the session's time zone.
    """
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_run_time(clock: Column) -> Column:
    """A run time as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(utc_wall_clock(clock), RUN_TIME_FORMAT)


def utc_instant(text: str) -> Column:
    """The instant of a ``yyyy-MM-dd HH:mm:ss`` UTC wall-clock text."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
