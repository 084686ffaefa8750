"""Streaming jobs over drop folders the test writes in waves.

The records below are made up for the test: people, e-mails and times.
"""

import json
import os
from collections import Counter

from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.schemas import LISTED_LANDING
from strata.streaming import landing as st

AS_OF = "2024-07-01"


def _record(i, day, hour=10, email=None, born="1990-05-05", sexo="F", nome=None, file=None):
    stamp = day or "2024-01-01"
    return {
        "source_file": file or f"output_2024_{stamp[5:7]}_{stamp[8:10]}_{hour:02d}_00_00_{i:010d}.json",
        "record_pos": 0,
        "nome": nome or f"Pessoa {i}",
        "sexo": sexo,
        "endereco": f"Rua {i}\nCidade/UF 00000-000",
        "telefone": f"555-{i:04d}",
        "email": email or f"p{i}@example.com",
        "foto": None,
        "nascimento": born,
        "profissao": "Teste",
        "dt_update": f"{day} {hour:02d}:00:00.000001" if day else "ontem",
    }


def _drop(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


WAVES = [
    [_record(1, "2024-01-01"), _record(2, "2024-01-01", sexo=None), _record(3, None)],
    [_record(4, "2024-01-02", born="2024-08-01"), _record(1, "2024-01-01"), _record(5, "2024-01-01", email="p1@example.com")],
    [_record(6, "2024-01-03", born=None, sexo=" F"), _record(7, "2023-12-31")],
]


def _run_waves(tmp_path, run):
    drop, out, chk = (str(tmp_path / n) for n in ("drop", "out", "chk"))
    result = None
    for n, wave in enumerate(WAVES):
        _drop(drop, f"wave{n}.json", wave)
        result = run(drop, out, chk)
    return result


def _batch(spark):
    rows = [r for wave in WAVES for r in wave]
    return spark.createDataFrame([tuple(r[f] for f in LISTED_LANDING.fieldNames()) for r in rows], LISTED_LANDING)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bronze_stream_equals_batch(spark, tmp_path):
    got = _run_waves(tmp_path, lambda d, o, k: st.landing_to_bronze_stream(spark, d, o, k))
    assert _rows(got) == _rows(to_bronze(_batch(spark), keep=["source_file"]))


def test_gold_stream_equals_batch_gold(spark, tmp_path):
    got = _run_waves(tmp_path, lambda d, o, k: st.streaming_gold(spark, d, o, k, as_of=AS_OF))
    assert _rows(got) == _rows(to_gold(to_silver(to_bronze(_batch(spark)), AS_OF)))


def test_gold_stream_keeps_its_first_run_date(spark, tmp_path):
    def run(d, o, k):
        return st.streaming_gold(spark, d, o, k, as_of=AS_OF if not os.path.exists(k) else "2030-01-01")

    got = _run_waves(tmp_path, run)
    assert _rows(got) == _rows(to_gold(to_silver(to_bronze(_batch(spark)), AS_OF)))


def test_dedup_stream_keeps_first_copy(spark, tmp_path):
    got = _run_waves(tmp_path, lambda d, o, k: st.dedup_stream(spark, d, o, k))
    fields = got.columns
    want = _batch(spark).select(*fields).distinct()
    assert _rows(got) == _rows(want)


def test_hourly_counts_include_late_records(spark, tmp_path):
    got = _run_waves(tmp_path, lambda d, o, k: st.hourly_counts_stream(spark, d, o, k))
    assert sum(r.records for r in got.collect()) == 7


def test_watermark_finalises_days_and_drops_too_late(spark, tmp_path):
    drop, out, chk = (str(tmp_path / n) for n in ("drop", "out", "chk"))
    waves = [
        [_record(1, "2024-01-01"), _record(2, "2024-01-02")],
        [_record(3, "2024-01-10")],
        [_record(4, "2024-01-01")],
        [_record(5, "2024-01-20")],
    ]
    for n, wave in enumerate(waves):
        _drop(drop, f"wave{n}.json", wave)
        got = st.watermarked_gold_stream(spark, drop, out, chk, as_of=AS_OF, delay="1 day")
    counts = {str(r.dt_base): r.total_users for r in got.collect()}
    assert counts.get("2024-01-01") == 1
    assert counts.get("2024-01-02") == 1
    assert "2024-01-20" not in counts


def test_upsert_stream_keeps_latest_profile(spark, tmp_path):
    from strata.plans.users import start_table
    from strata.schemas import USERS

    users_dir = str(tmp_path / "users")
    start_table(spark, users_dir, spark.createDataFrame([], USERS))
    got = _run_waves(tmp_path, lambda d, o, k: st.upsert_stream(spark, d, users_dir, k))
    by_email = {r.email: r for r in got.collect()}
    # p1 appears three times; the latest record time wins, ties to the greatest file.
    assert by_email["p1@example.com"].nome == "Pessoa 5"
    assert len(by_email) == 5
