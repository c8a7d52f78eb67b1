"""Rating lines with invisible characters and missing stars, days and joins that don't depend on the data."""

import datetime as dt

from pyspark.sql import functions as F

from starling.operators.joins import lookup_join
from starling.sources.rating_files import quarantine_review_lines, read_interactions, read_ratings
from starling.streaming.jobs import utc_day


def test_invisible_line_separators_go_to_quarantine(spark, tmp_path):
    lines = ["u1,b1,5", "u2,b2,5\u0085", "u3,b3,4 ", "u4,b4,3  "]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert {(r.line_no, r.reason) for r in quarantine_review_lines(rows).collect()} == {(i, "bad_stars") for i in (1, 2, 3)}
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    assert [r.user_id for r in read_ratings(spark, str(tmp_path), strict=False).collect()] == ["u1"]


def test_interactions_ignore_stars(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,business_id,stars\nu1,b1,5\nu2,b2\nu3,b3,four\nu4,b4,9\n,b5,1\n")
    assert sorted(r.user_id for r in read_interactions(spark, str(tmp_path)).collect()) == ["u1", "u2", "u3", "u4"]


def test_day_is_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.range(1).select(F.timestamp_micros(F.lit(1_700_010_000_000_000)).alias("t"))
        assert rows.select(utc_day("t")).first()[0] == dt.date(2023, 11, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lookup_join_equals_a_plain_join(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).alias("k"), "id")
    values = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    for how in ("inner", "left"):
        got, plain = lookup_join(rows, values, "k", "id", how), rows.join(values, "k", how)
        assert got.exceptAll(plain).count() == 0 and got.count() == plain.count()
