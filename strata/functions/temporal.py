"""Parsing of landing text into times and dates.

Landing text is dirty: ``NaT``, ``ontem``, month 13, ``dd/MM/yyyy`` birth
dates, impossible days such as ``2023-02-30``.  A value that does not match
the expected layout, or names no real instant, becomes NULL; nothing fails
the job or drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record time layout: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction.
RECORD_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Birth date layout: yyyy-MM-dd naming a real calendar day.
BIRTH_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Landing file names carry their write time: output_YYYY_MM_DD_HH_MM_SS_<batch>.json
FILE_STAMP_REGEX = r"output_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_time(text: Column | str) -> Column:
    """``dt_update`` text -> timestamp in the session zone (UTC), else NULL."""
    t = _col(text)
    # A cast takes other layouts too, but is much faster than parsing by a format.
    return F.when(t.rlike(RECORD_TIME_REGEX), t.try_cast("timestamp"))


def birth_date(text: Column | str) -> Column:
    """``nascimento`` text -> date when it is a real ``yyyy-MM-dd`` day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(BIRTH_DATE_REGEX), t.try_cast("date"))


def record_day(ts: Column | str) -> Column:
    """The calendar day of a timestamp in the session zone (``dt_base``)."""
    return F.to_date(_col(ts))


def file_stamp(name: Column | str) -> Column:
    """Write time stamped in a landing file name, NULL when the name has none."""
    n = _col(name)
    parts = [F.regexp_extract(n, FILE_STAMP_REGEX, i) for i in range(1, 7)]
    text = F.concat(
        parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "),
        parts[3], F.lit(":"), parts[4], F.lit(":"), parts[5],
    )
    return F.when(n.rlike(FILE_STAMP_REGEX), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
