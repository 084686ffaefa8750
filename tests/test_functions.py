"""Column functions on hand-made tricky text."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.keys import email_key, phone_digits
from strata.functions.temporal import birth_date, file_stamp, record_day, record_time

TIMES = {
    "2024-01-15 23:59:59.999999": dt.datetime(2024, 1, 15, 23, 59, 59, 999999),
    "2024-01-16 00:00:00": dt.datetime(2024, 1, 16),
    "2024-01-16 00:00:00.5": dt.datetime(2024, 1, 16, 0, 0, 0, 500000),
    "2024-02-29 12:00:00": dt.datetime(2024, 2, 29, 12),
    "2023-02-29 12:00:00": None,
    "2024-01-15 23:59:60": None,
    "2024-01-15 24:00:00": None,
    "2024-13-01 10:00:00": None,
    "2024-01-15 10:00:00.1234567": None,
    "2024-01-15 10:00:00.": None,
    "2024-01-15T10:00:00": None,
    " 2024-01-15 10:00:00": None,
    "2024-01-15 10:00:00 ": None,
    "2024-1-15 10:00:00": None,
    "NaT": None,
    "ontem": None,
    "": None,
    None: None,
}

DATES = {
    "1990-05-05": dt.date(1990, 5, 5),
    "2000-02-29": dt.date(2000, 2, 29),
    "1900-02-29": None,
    "2023-02-30": None,
    "2024-01-32": None,
    "2024-01-00": None,
    "15/03/1980": None,
    "1980-03-15 ": None,
    "19800315": None,
    "": None,
    None: None,
}


def test_record_time_and_day(spark):
    df = spark.createDataFrame([(k,) for k in TIMES], "t string")
    got = {r.t: (r.ts, r.d) for r in df.select("t", record_time("t").alias("ts"), record_day(record_time("t")).alias("d")).collect()}
    for text, want in TIMES.items():
        assert got[text][0] == want, text
        assert got[text][1] == (want.date() if want else None), text


def test_birth_date(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "t string")
    got = {r.t: r.d for r in df.select("t", birth_date("t").alias("d")).collect()}
    assert got == DATES


def test_file_stamp(spark):
    names = {
        "output_2024_07_20_23_59_59_0000000001.json": dt.datetime(2024, 7, 20, 23, 59, 59),
        "output_2024_01_02_03_04_05_0000000009_copia.json": dt.datetime(2024, 1, 2, 3, 4, 5),
        "output_2024_13_02_03_04_05_0000000009.json": None,
        "landing.json": None,
    }
    df = spark.createDataFrame([(k,) for k in names], "n string")
    got = {r.n: r.s for r in df.select("n", file_stamp("n").alias("s")).collect()}
    assert got == names


def test_keys(spark):
    # Made-up e-mails and phone numbers.
    rows = [
        ("  Ana.Lima@Example.COM ", "(11) 98765-4321"),
        ("\tteste@example.com\n", "555-0101 x23"),
        ("   ", "12345"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "e string, p string")
    got = [(r.k, r.d) for r in df.select(email_key("e").alias("k"), phone_digits("p").alias("d")).collect()]
    assert got == [
        ("ana.lima@example.com", "11987654321"),
        ("teste@example.com", None),
        (None, None),
        (None, None),
    ]
    assert df.select(F.count(email_key("e"))).first()[0] == 2
