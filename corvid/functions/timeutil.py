"""Time expressions that do not depend on the session time zone.

Epoch numbers become ``timestamp_ntz`` values holding UTC wall time; a zone
conversion then gives local wall time.  Field extraction on ``timestamp_ntz``
is zone-free, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC wall time (``timestamp_ntz``)."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as UTC wall time (``timestamp_ntz``)."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def local_wall_time(utc_ntz: Column | str, zone: str) -> Column:
    """UTC wall time converted to wall time in ``zone`` (an offset such as ``+03:00`` or a region)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_ntz))


def truncate_to_hour(ntz: Column | str) -> Column:
    """A ``timestamp_ntz`` cut to the start of its hour, staying ``timestamp_ntz``."""
    t = _col(ntz)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
