"""Event-time parsing shared by the feed readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlens.functions.addresses import let, strip_ws

# ISO 8601 date, optional time (``T`` or a space), optional fraction and zone.
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,][0-9]+)?)?)?"
    r"\s*(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)

# The form most feeds write, in UTC: Spark reads it without a format.
USUAL_PATTERN = r"^[12][0-9]{3}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|\+00:00)?$"


def iso_epoch_seconds(c) -> Column:
    """Epoch seconds of an ISO 8601 text, or null when it does not parse.

    A space may replace ``T``; fractions of a second are dropped; a zone
    offset (``Z``, ``+02:00``, ``+0200``, ``+02``) is honoured and no zone means
    UTC, whatever the session time zone.  The basic form without hyphens and
    colons (``20240101T120000Z``) means the same."""

    def usual_seconds(x: Column) -> Column:
        return F.unix_seconds(F.concat(F.substring(x, 1, 19), F.lit("Z")).try_cast("timestamp"))

    return let(strip_ws(c), lambda x: F.when(x.rlike(USUAL_PATTERN), usual_seconds(x)).otherwise(_any_iso_seconds(x)))


def _any_iso_seconds(text: Column) -> Column:
    t = F.regexp_replace(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})(?=T|$)", "$1-$2-$3")
    t = F.regexp_replace(t, r"^(.{10}T[0-9]{2})([0-9]{2})([0-9]{2})", "$1:$2:$3")
    t = F.regexp_replace(t, r"^(.{10}T[0-9]{2})([0-9]{2})", "$1:$2")

    def seconds(parts: Column) -> Column:
        date, hh, mi, ss, zone = (F.get(parts, i) for i in range(5))
        local = F.concat(
            date,
            F.lit(" "),
            F.when(hh == "", F.lit("00")).otherwise(hh),
            F.lit(":"),
            F.when(mi == "", F.lit("00")).otherwise(mi),
            F.lit(":"),
            F.when(ss == "", F.lit("00")).otherwise(ss),
            F.lit("+00:00"),
        )
        ts = F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
        off_h = F.substring(zone, 2, 2).cast("int")
        off_m = F.when(F.length(zone) > 3, F.substring(zone, -2, 2).cast("int")).otherwise(0)
        sign = F.when(F.startswith(zone, F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
        offset_s = F.when(zone.isin("", "Z", "z"), F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60))
        return F.unix_seconds(ts) - offset_s.cast("bigint")

    # The text is taken apart once: an expression that repeats these steps for
    # every part outgrows what Spark compiles, and is then many times slower.
    split = let(t, lambda x: F.when(x.rlike(ISO_PATTERN), F.split(F.regexp_replace(x, ISO_PATTERN, "$1,$2,$3,$4,$5"), ",")))
    return let(split, seconds)
