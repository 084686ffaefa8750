"""Column expressions: every function takes and returns ``Column`` objects,
so the work stays inside Spark's generated code."""

from strata.functions.ages import age_group, age_years, days_between
from strata.functions.keys import email_key, phone_digits
from strata.functions.temporal import birth_date, file_stamp, record_day, record_time

__all__ = [
    "age_group",
    "age_years",
    "birth_date",
    "days_between",
    "email_key",
    "file_stamp",
    "phone_digits",
    "record_day",
    "record_time",
]
