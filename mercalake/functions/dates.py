"""Date, age and epoch expressions.

Epoch conversions add to the zoneless epoch instead of going through the session time
zone, so ``1672534803965`` milliseconds is the same wall time under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
_MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A zoneless timestamp literal, e.g. ``ntz('2025-01-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_days_to_date(days) -> Column:
    """Days since 1970-01-01 as a DATE."""
    return F.date_from_unix_date(_col(days).cast("int"))


def epoch_micros_to_timestamp(micros) -> Column:
    """Microseconds since the epoch as a zoneless timestamp (UTC wall time)."""
    return F.timestamp_add("MICROSECOND", _col(micros).cast("long"), ntz(_EPOCH))


def epoch_millis_to_timestamp(millis) -> Column:
    """Milliseconds since the epoch as a zoneless timestamp (UTC wall time)."""
    return F.timestamp_add("MILLISECOND", _col(millis).cast("long"), ntz(_EPOCH))


def utc_date_of_millis(millis) -> Column:
    """The UTC calendar date of an epoch in milliseconds."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(_MS_PER_DAY)).cast("int"))


def exact_age(birth, on) -> Column:
    """Completed years from ``birth`` to ``on``: the year difference, one less before the birthday.

    Compares (month, day) pairs, so someone born on 29 February becomes a year older
    on 1 March in years without that day. NULL in, NULL out.
    """
    b, d = _col(birth), _col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def year_difference(year: int, birth) -> Column:
    """Age by subtracting the birth year from ``year``, birthdays ignored."""
    return (F.lit(year) - F.year(_col(birth))).cast("int")
