"""Written files, entry-point checks and re-runs."""

import os

import pytest

from starling.plans import jobs
from starling.sources import rating_files as L
from starling.sources import versioned as V


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_similar_pairs_file(spark, folder, tmp_path):
    out = str(tmp_path / "pairs")
    lines = [r["line"] for r in jobs.export_similar_pairs_csv(spark, folder, out).orderBy("line_no").collect()]
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        written = fh.read().splitlines()
    assert written == lines
    assert written[0] == "business_id_1, business_id_2, similarity"
    keys = [tuple(x.split(",")[:2]) for x in written[1:]]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    exact = {(r[0], r[1]): r[2] for r in jobs.similar_businesses_exact(spark, folder).collect()}
    for line in written[1:]:
        a, b, s = line.split(",")
        assert float(s) == exact[(a, b)] and s == repr(float(s))


def test_prediction_file(spark, folder, tmp_path):
    out = str(tmp_path / "pred")
    jobs.export_predictions_csv(spark, folder, out)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        written = fh.read().splitlines()
    assert written[0] == "user_id, business_id, prediction"
    pred = {(r[0], r[1]): r[2] for r in jobs.predict_user_cf(spark, folder).collect()}
    got = {}
    for line in written[1:]:
        u, b, p = line.split(",")
        assert "e" not in p.lower()
        got[(u, b)] = float(p)
    assert set(got) == set(pred)
    assert all(got[k] == pytest.approx(v, rel=1e-9) for k, v in pred.items())


def test_unknown_case_fails_before_reading():
    with pytest.raises(ValueError, match="valid cases are 1"):
        jobs.run_case(None, "/nonexistent/folder", 4)


def test_unknown_method_fails(spark, folder):
    with pytest.raises(ValueError, match="unknown method"):
        jobs.compare_models(spark, folder, ("als", "svd"))


def test_merge_twice_changes_nothing(spark, folder, tmp_path):
    table = str(tmp_path / "ratings")
    first = sorted(tuple(r) for r in jobs.merge_incoming_ratings(spark, folder, table).collect())
    second = sorted(tuple(r) for r in jobs.merge_incoming_ratings(spark, folder, table).collect())
    assert first == second
    assert {r[3] for r in first} == {"incoming", "reviews"}


def test_an_older_file_merged_again_changes_nothing(spark, tmp_path):
    def lines(file, *texts):
        return spark.createDataFrame(
            [(file, i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no long, line string"
        )

    loaded = spark.createDataFrame([("u", "b", 1.0), ("u", "c", 1.0)], "user_id string, business_id string, stars double")
    older, newer = lines("a.csv", "u,b,2", "u,b,none"), lines("b.csv", "u,b,5")
    table = str(tmp_path / "merged")
    for part in (older, newer, older):
        jobs.merge_review_lines(part, loaded, table)
    rows = V.read_latest(spark, f"{table}/ratings")
    assert {tuple(r)[:3] for r in rows.collect()} == {("u", "b", 5.0), ("u", "c", 1.0)}
    assert [r["line"] for r in V.read_latest(spark, f"{table}/quarantine").collect()] == ["u,b,none"]


def test_only_committed_versions_are_read(spark, tmp_path):
    table = str(tmp_path / "table")
    assert V.read_latest(spark, table) is None
    V.append_version(spark.range(3), table)
    spark.range(9).write.parquet(f"{table}/data/unfinished")
    assert V.read_latest(spark, table).count() == 3


def test_a_second_writer_keeps_the_rows_of_the_first(spark, tmp_path):
    table = str(tmp_path / "table")
    V.append_version(spark.range(1), table)
    others = iter([10, 20])

    def add_five(current):
        # Another writer publishes while the first two attempts are under way.
        other = next(others, None)
        if other:
            V.append_version(current.unionAll(spark.range(other, other + 1)), table)
        return current.unionAll(spark.range(5, 6))

    assert V.update_table(spark, table, add_five) == 4
    assert sorted(r["id"] for r in V.read_latest(spark, table).collect()) == [0, 5, 10, 20]


def test_case_runs_report_rmse(spark, folder, tmp_path):
    pred, score = jobs.run_case(spark, folder, 3, str(tmp_path / "case3"))
    want = jobs.rmse_item_cf(spark, folder).first()["rmse"]
    assert score == pytest.approx(want, rel=1e-9)
    assert pred.count() == jobs.load_targets(spark, folder).count()


def test_raw_files_read_and_load(spark, tmp_path):
    # Made-up rating files: a header, a blank line, a bad line, a repeated header mid-file.
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    (incoming / "a.csv").write_text("user_id,business_id,stars\nu1,b1,4\n\nu2,b2,six\nuser_id,business_id,stars\nu3,b3,5\n")
    (incoming / "b.csv").write_text("u4,b4,1.5\r\nu5,b5\r\n")
    lines = L.read_rating_files(spark, str(incoming))
    got = sorted((r[0].rsplit("/", 1)[-1], r[1], r[2]) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "user_id,business_id,stars"),
        ("a.csv", 2, "u1,b1,4"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "u2,b2,six"),
        ("a.csv", 5, "user_id,business_id,stars"),
        ("a.csv", 6, "u3,b3,5"),
        ("b.csv", 1, "u4,b4,1.5\r"),
        ("b.csv", 2, "u5,b5\r"),
    ]
    good_dir, bad_dir = str(tmp_path / "good"), str(tmp_path / "bad")
    jobs.write_review_lines(lines, good_dir, bad_dir)
    good = sorted((r["user_id"], r["stars"]) for r in spark.read.parquet(good_dir).collect())
    bad = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(bad_dir).collect())
    assert good == [("u1", 4.0), ("u3", 5.0), ("u4", 1.5)]
    assert bad == [(2, "too_few_fields"), (4, "bad_stars")]


def test_strict_ratings_read_fails_on_a_bad_line(spark, tmp_path):
    # Made-up train files.
    ok = tmp_path / "ok"
    ok.mkdir()
    (ok / "t.csv").write_text("user_id,business_id,stars\nu1,A,4.0,extra\nx,business_id,4\n\nu2,B,3\n")
    got = sorted(tuple(r) for r in L.read_ratings(spark, str(ok)).collect())
    assert got == [("u1", "A", 4.0), ("u2", "B", 3.0)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "t.csv").write_text("u1,A,bad\n")
    with pytest.raises(Exception, match="bad rating line"):
        L.read_ratings(spark, str(bad)).collect()


def test_similar_pairs_file_reads_back(spark, folder, tmp_path):
    from starling.sources.csv_files import read_similar_pairs

    out = str(tmp_path / "pairs")
    jobs.export_similar_pairs_csv(spark, folder, out)
    back = sorted(tuple(r) for r in read_similar_pairs(spark, out).collect())
    want = sorted(tuple(r) for r in jobs.similar_businesses_lsh(spark, folder).collect())
    assert back == want


def test_strict_ratings_read_fails_when_only_counted(spark, tmp_path):
    (tmp_path / "good.csv").write_text("user_id, business_id, stars\n\nu1,b1,4.0\n")
    assert L.read_ratings(spark, str(tmp_path)).count() == 1
    (tmp_path / "bad.csv").write_text("u1,b2,many\n")
    with pytest.raises(Exception, match="bad rating line"):
        L.read_ratings(spark, str(tmp_path)).count()
