"""Column functions: references, strict casts, tolerant booleans, names, ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from healthloom.functions import ages, fhir


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first()["x"]


def test_reference_ids(spark):
    cases = {"Patient/a": "a", "a": "a", "Patient/a/_history/2": "a", "Patient/": None, "https://h/Patient/a": None,
             "": None, "  ": None}
    for text, expected in cases.items():
        assert _one(spark, fhir.ref_id, text) == expected, text
    assert _one(spark, fhir.ref_type, "Patient/a") == "Patient"
    assert _one(spark, fhir.ref_type, "a") is None


def test_strict_dates_reject_partial_and_impossible(spark):
    for text in ("", "2024-02-30", "2024-05", "garbage", None):
        assert _one(spark, fhir.strict_date, text) is None, text
    assert _one(spark, fhir.strict_date, "2024-03-01T00:00:00") == dt.date(2024, 3, 1)


def test_strict_timestamps_honour_offsets(spark):
    assert _one(spark, fhir.strict_timestamp, "2024-12-19T05:02:44+03:00") == dt.datetime(2024, 12, 19, 2, 2, 44)
    assert _one(spark, fhir.strict_timestamp, "2024-03-01") == dt.datetime(2024, 3, 1)
    assert _one(spark, fhir.strict_timestamp, "2024-05") is None
    assert _one(spark, fhir.strict_timestamp, "2024-02-30T10:00:00Z") is None


def test_tolerant_booleans(spark):
    for text in ("true", "T", " yes ", "y", "1"):
        assert _one(spark, lambda c: fhir.tolerant_bool(c, None), text) is True
    for text in ("false", "f", "NO", "n", "0"):
        assert _one(spark, lambda c: fhir.tolerant_bool(c, None), text) is False
    assert _one(spark, lambda c: fhir.tolerant_bool(c, True), "") is True
    assert _one(spark, lambda c: fhir.tolerant_bool(c, True), None) is True
    assert _one(spark, lambda c: fhir.tolerant_bool(c, None), "maybe") is None


def test_decimal_accepts_numeric_text(spark):
    assert float(_one(spark, fhir.to_decimal, "141")) == 141.0
    assert float(_one(spark, fhir.to_decimal, " 1.50 ")) == 1.5
    assert _one(spark, fhir.to_decimal, "n/a") is None


def test_completed_months_and_years(spark):
    rows = [(dt.date(2023, 1, 31), dt.date(2023, 2, 28), 0), (dt.date(2020, 2, 29), dt.date(2021, 2, 28), 11),
            (dt.date(2020, 1, 15), dt.date(2025, 1, 15), 60), (dt.date(2025, 3, 1), dt.date(2024, 1, 15), -13)]
    df = spark.createDataFrame(rows, "b date, a date, m int")
    got = df.select("m", ages.age_months("b", "a").alias("x"), ages.age_years("b", "a").alias("y")).collect()
    for r in got:
        assert r["x"] == r["m"]
        assert r["y"] == int(r["m"] / 12)


def test_age_bands(spark):
    as_of = dt.date(2026, 1, 1)
    cases = [(dt.date(2025, 12, 20), "under_1_month"), (dt.date(2025, 11, 15), "under_2_months"),
             (dt.date(2025, 5, 1), "under_1"), (dt.date(2022, 1, 1), "1_to_4"), (dt.date(2015, 1, 2), "5_to_10"),
             (dt.date(2010, 1, 1), "11_to_19"), (dt.date(2003, 1, 1), "20_to_24"), (dt.date(1990, 1, 1), "over_24"),
             (None, "unknown")]
    df = spark.createDataFrame([(b, g) for b, g in cases], "b date, g string")
    for r in df.select("g", ages.age_group("b", F.lit(as_of)).alias("x")).collect():
        assert r["x"] == r["g"]


def test_names_and_phones(spark):
    df = spark.createDataFrame(
        [('{"name":[{"prefix":["Dr."],"given":["Ana","Maria","X"],"family":"Okello"}],'
          '"telecom":[{"use":"home","value":"1"},{"use":"mobile","value":" "},{"use":"mobile","value":"2"}]}',),
         ('{"name":[{"prefix":"Ms.","given":["Bo"]}]}',)], "j string")
    from healthloom.sources.schemas import PATIENT

    parsed = df.select(F.from_json("j", PATIENT).alias("r"))
    got = parsed.select(fhir.human_name(F.col("r.name")).alias("n"), fhir.best_phone(F.col("r.telecom")).alias("p")).collect()
    assert got[0]["n"] == "Dr. Ana Maria Okello" and got[0]["p"] == "2"
    assert got[1]["n"] == "Ms. Bo" and got[1]["p"] is None
