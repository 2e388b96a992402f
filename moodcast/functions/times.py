"""Time expressions: post timestamps, minute and hour floors, epoch seconds and range labels.

Floors are computed on epoch values, so they are UTC floors whatever the session time zone.
Rendered text (ISO times, range labels) is produced from the UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a status's created_at after the weekday: 'Jun 07 14:23:45 -0400 2017'.
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# Range label layout of the bucket index: '07-Jun-2017 02:00PM'.
LABEL_PATTERN = "dd-MMM-yyyy hh:mma"
# Bucket widths accepted by the index labels, in seconds.
BUCKET_WIDTHS = {"12h": 12 * 3600, "1h": 3600, "10m": 600}


def parse_post_time(c: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss Z yyyy' into an instant, honouring the offset; else null.

    Spark's parser rejects a day-of-week field, so the three-letter weekday is checked for
    shape only and skipped.  ISO text, empty strings and impossible dates give null.
    """
    return F.when(
        c.rlike("^[A-Za-z]{3} "),
        F.try_to_timestamp(F.substring(c, F.lit(5), F.char_length(c)), F.lit(POST_TIME_PATTERN)),
    )


def floor_minute(ts: Column) -> Column:
    """Cut seconds and fractions from an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def hour_epoch(ts: Column) -> Column:
    """Epoch seconds of the UTC hour that holds the instant."""
    secs = F.unix_seconds(ts)
    return secs - F.pmod(secs, F.lit(3600))


def utc_wall_time(ts: Column) -> Column:
    """The instant's UTC wall-clock time as TIMESTAMP_NTZ, for rendering without a zone shift."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def format_iso_utc(ts: Column) -> Column:
    """Render an instant as 'yyyy-MM-ddTHH:mm:ss+00:00'."""
    return F.concat(F.date_format(utc_wall_time(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def parse_iso_utc(c: Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss' (any offset suffix ignored) as a UTC instant."""
    return F.try_to_timestamp(
        F.concat(F.substring(c, 1, 19), F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ")
    )


def range_label(epoch_seconds: Column) -> Column:
    """Label an epoch second in UTC as 'dd-MMM-yyyy hh:mma', e.g. '09-Mar-2026 09:00PM'."""
    return F.date_format(utc_wall_time(F.timestamp_seconds(epoch_seconds)), LABEL_PATTERN)


def bucket_width_seconds(freq: str) -> int:
    """Width of a bucket code; unknown codes are an error, never a zero-width range."""
    try:
        return BUCKET_WIDTHS[freq]
    except KeyError:
        raise ValueError(f"unknown bucket width {freq!r}; expected one of {sorted(BUCKET_WIDTHS)}") from None


def range_columns(ts: Column, freq: str = "1h") -> dict[str, Column]:
    """The index's label columns for an hour start in epoch seconds."""
    width = bucket_width_seconds(freq)
    low = range_label(ts)
    top = range_label(ts + F.lit(width))
    return {"drange_low": low, "drange_top": top, "date_range": F.concat_ws(" - ", low, top)}


def to_local(ts: Column, tz: str = "UTC") -> Column:
    """Shift an instant to the wall-clock time of zone ``tz`` (a named zone, so daylight
    saving is applied per instant)."""
    return F.from_utc_timestamp(ts, tz)


def floor_hour(ts: Column, tz: str = "UTC") -> Column:
    """The start of the hour holding the instant, with hours counted in zone ``tz``.

    For zones whose offset is a whole number of hours this equals the UTC floor.
    """
    return F.to_utc_timestamp(F.date_trunc("hour", F.from_utc_timestamp(ts, tz)), tz)
