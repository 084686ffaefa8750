import datetime as dt
import re

from pyspark.sql import functions as F

from strata.llm.pseudonyms import pseudonymise


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int("0246813579"[int(c)]) for i, c in enumerate(reversed(digits))) % 10 == 0


def iban(text):
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    out = pseudonymise(docs, key)
    assert out.columns == docs.columns
    return [r["text"] for r in out.orderBy("doc_id").collect()]


# All values below are made up for the test.
VALUES = {
    "4111 1111 1111 1111": lambda v: re.fullmatch(r"\d{4}( \d{4}){3}", v) and luhn(v.replace(" ", "")),
    "4799134681044206": lambda v: re.fullmatch(r"\d{16}", v) and luhn(v),
    "+1 (319) 555-5132": lambda v: re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", v),
    "+49 30 1234567": lambda v: re.fullmatch(r"\+49 \d\d \d{7}", v),
    "219-09-9999": lambda v: re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", v),
    "27.109.211.155": lambda v: all(int(x) <= 255 for x in v.split(".")),
    "1984-02-29": lambda v: 1900 <= dt.date.fromisoformat(v).year <= 2099,
    "29/02/1984": lambda v: dt.datetime.strptime(v, "%d/%m/%Y"),
    "(319) 555-0100": lambda v: re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", v),
    "319-555-0100": lambda v: re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", v),
    "GB82 WEST 1234 5698 7654 32": lambda v: re.fullmatch(r"GB\d\d WEST( \d{4}){3} \d\d", v) and iban(v),
    "DE89370400440532013000": lambda v: re.fullmatch(r"DE\d{20}", v) and iban(v),
    "ana.24@mail6.example.org": lambda v: re.fullmatch(r"user-[0-9a-f]{24}@example\.com", v),
}


def test_formats_stay_valid_and_equal_values_stay_linked(spark):
    texts = [f"É {v}, and\n({v})." for v in VALUES]
    first, other = replaced(spark, texts), replaced(spark, texts, key="another")
    for (value, valid), new, keyed in zip(VALUES.items(), first, other, strict=True):
        one, two = new[2:].split(", and\n")
        assert two == f"({one})." and one != value and valid(one), new
        assert new != keyed
    iso, slashes = first[6][2:12], first[7][2:12]
    assert dt.date.fromisoformat(iso) == dt.datetime.strptime(slashes, "%d/%m/%Y").date()


def test_different_values_get_different_pseudonyms(spark):
    days = [str(dt.date(1900, 1, 1) + dt.timedelta(i)) for i in range(73049)]
    frame = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "doc_id int, text string")
    assert sorted(r["text"] for r in pseudonymise(frame, "k").collect()) == days
    dates = [dt.date.fromisoformat(d) for d in days]
    slashed = sorted({d.strftime(layout) for d in dates for layout in ("%d/%m/%Y", "%m/%d/%Y")})
    frame = spark.createDataFrame([(i, d) for i, d in enumerate(slashed)], "doc_id int, text string")
    assert sorted(r["text"] for r in pseudonymise(frame, "k").collect()) == slashed
    lines = spark.range(20_000).select(F.format_string("+1 (200) 20%d-%04d", (F.col("id") / 10_000).cast("int"), F.col("id") % 10_000).alias("text"))
    assert pseudonymise(lines, "k").distinct().count() == 20_000


def test_one_value_in_several_notations_stays_linked(spark):
    iso, time, us, plain, abroad = replaced(spark, ["1984-02-29", "1984-02-29T10:00:00Z", "02/29/1984", "319-555-0100", "+1 319-555-0100"])
    assert iso != "1984-02-29" and time == f"{iso}T10:00:00Z"
    assert us == dt.date.fromisoformat(iso).strftime("%m/%d/%Y")
    assert abroad == f"+1 {plain}"


def test_key_is_not_in_the_plan(spark):
    docs = spark.createDataFrame([("1984-02-29",)], "text string")
    new = pseudonymise(docs, "made-up-secret")
    new.collect()
    assert "made-up-secret" not in new._jdf.queryExecution().toString()


def test_everything_else_stays(spark):
    # Wrong check digit, impossible dates and addresses, parts of longer tokens, plain numbers.
    texts = [None, "", "4111111111111112", "2023-02-30 31/04/2020", "300.1.2.3", "a1984-02-29b", "token=4799134681044206f", "v1.2.3.4.5", "000-12-3456", "119-555-0100", "GB83 WEST 1234 5698 7654 32", "1999, 12 34 56", "plain " * 50_000]
    assert replaced(spark, texts) == texts
    assert replaced(spark, []) == []
