"""Normalised keys used to match people across records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(email: Column | str) -> Column:
    """E-mail with surrounding white space removed and lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(_col(email), r"^\s+|\s+$", ""))
    return F.when(key != F.lit(""), key)


def phone_digits(phone: Column | str, min_digits: int = 8) -> Column:
    """Digits of a phone number before any extension ``x``; NULL when too short."""
    digits = F.regexp_replace(F.substring_index(_col(phone), "x", 1), "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)
