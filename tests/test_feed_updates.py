"""Month reloads, feed matches, department words and inferred CSV types on small made-up feeds."""

import datetime as dt
import os

import pytest
from tests.compare import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from feedworks.jobs import fires, meetings
from feedworks.plans import fire_matches
from feedworks.plans import meetings as meeting_plan
from feedworks.sources.files import csv_headers
from feedworks.sources.inference import column_types, fitting_types, infer_csv, narrowest
from feedworks.streaming import feeds
from pyspark.sql import functions as F

EXPORT = "detection_id long, version string, member string"


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def test_matches_equal_all_pairs(spark):
    day = dt.date(2021, 5, 1)
    places = [(0.0, 0.0), (0.05, -0.05), (0.05001, 0.0), (-0.05, 0.05), (10.0, 179.99), (10.0, -179.99)]
    times = [(day, 0), (day, 1200), (day, 1201), (day - dt.timedelta(1), 1200), (day, 2400), (None, 5), (day, None)]
    rows = [(i, *p, *t) for i, (p, t) in enumerate((p, t) for p in places for t in times)]
    feed = spark.createDataFrame([*rows, rows[0]], "detection_id long, latitude double, longitude double, acq_date date, acq_time int")

    def minute(row):
        return None if row[3] is None or row[4] is None else row[3].toordinal() * 1440 + row[4] // 100 * 60 + row[4] % 100

    want = []
    for a in rows:
        gaps = [
            abs(minute(a) - minute(b))
            for b in rows
            if None not in (minute(a), minute(b)) and all(abs(round(a[i] * 1e5) - round(b[i] * 1e5)) <= 5000 for i in (1, 2)) and abs(minute(a) - minute(b)) <= 720
        ]
        want.append((a[0], len(gaps), min(gaps, default=None)))
    assert sorted(tuple(r) for r in fire_matches.confirmations(feed, feed).collect()) == want
    assert fire_matches.confirmations(feed.where("false"), feed).count() == 0


def test_jobs_equal_reference_sql(spark):
    base = data_dir("sf0.001")
    for job, sql in ((fires.fire_feed_matches, fires.FIRE_FEED_MATCHES_SQL), (meetings.meeting_words_per_department, meetings.MEETING_WORDS_PER_DEPARTMENT_SQL)):
        assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(duck(base), sql))


def test_department_words_count_meetings_once(spark):
    rows = [("a", 75, "Débat, débat!", None), ("a", 75, "DÉBAT", "x1y"), ("a", None, "other", None), ("b", 13, None, "débat"), (None, 13, "unseen", None)]
    found = {(r.authorDept, r.word): (r.meetings, r.lift) for r in meeting_plan.department_words(spark.createDataFrame(rows, "id string, authorDept int, title string, body string")).collect()}
    assert found == {(75, "débat"): (1, 1.0), (75, "x"): (1, 2.0), (75, "y"): (1, 2.0), (None, "other"): (1, 2.0), (13, "débat"): (1, 1.0)}


def test_types_suit_all_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.csv").write_text('n,code,day,big,label\n1,2.0,2021-05-01,1,"x, y"\n-2,2.0,,2," z"\n')
    (tmp_path / "deep" / "b.csv").write_text("label,day,n,big,only\nq,2021-02-30,1.5,9999999999,\n")
    (tmp_path / "deep" / "c.csv").write_text("n,code\n,abc\n")
    (tmp_path / "skip.CSV").write_text("other\n1\n")
    table, report = infer_csv(spark, str(tmp_path))
    assert {r.column_name: (r.type, r.file_types, r.files, r.filled) for r in report.collect()} == {
        "n": ("double", ["double", "int"], 3, 3),
        "code": ("string", ["double", "string"], 2, 3),
        "day": ("string", ["date", "string"], 2, 2),
        "big": ("bigint", ["bigint", "int"], 2, 3),
        "label": ("string", ["string"], 2, 3),
        "only": ("string", [], 1, 0),
    }
    rows = {(r.n, r.code, r.day, r.big, r.label, r.only, r.member) for r in table.collect()}
    assert rows == {
        (1.0, "2.0", "2021-05-01", 1, "x, y", None, "a.csv"),
        (-2.0, "2.0", None, 2, " z", None, "a.csv"),
        (1.5, None, "2021-02-30", 9999999999, "q", None, "deep/b.csv"),
        (None, "abc", None, None, None, None, "deep/c.csv"),
    }


def test_types_of_odd_files(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("n,n,,m\n1,x,y,\n2\n")
    (tmp_path / "header.csv").write_text("m,only\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "a+b é.csv").write_text("m,n\n2147483648,\n9223372036854775808,-2147483648\n")
    table, report = infer_csv(spark, str(tmp_path))
    assert {tuple(r[:2]) + (tuple(r.file_types), r.files, r.filled) for r in report.collect()} == {
        ("m", "double", ("double",), 3, 2),
        ("n", "int", ("int",), 2, 3),
        ("only", "string", (), 1, 0),
    }
    assert {(r.m, r.n, r.only, r.member) for r in table.collect()} == {
        (None, 1, None, "twice.csv"), (None, 2, None, "twice.csv"),
        (2147483648.0, None, None, "a+b é.csv"), (9223372036854775808.0, -2147483648, None, "a+b é.csv"),
    }


def test_narrowest_type_of_odd_texts(spark):
    want = {
        "2147483647": "int", "-2147483648": "int", "+5": "int", "000000000000000000007": "int",
        "2147483648": "bigint", "-2147483649": "bigint", "9223372036854775807": "bigint",
        "9223372036854775808": "double", "5.": "double", "-.5e+3": "double", "1e999": "double",
        "2021-02-28": "date", "2021-02-30": "string", "2021-1-1": "string",
        " 1": "string", "1 ": "string", "+": "string", ":": "string", "NaN": "string", "1d": "string", "12:30": "string", "٣": "string", "": "string", None: None,
    }
    texts = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.type for r in texts.select("t", narrowest(fitting_types(F.col("t"))).alias("type")).collect()} == want


def test_lines_stay_where_they_are_while_types_are_found(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,m\n1,2\n")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        types = column_types(spark, str(tmp_path), csv_headers(spark, str(tmp_path)), 2)
        plan = types._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    scan = next(i for i, line in enumerate(plan) if "FileScan csv" in line)
    moved = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
    assert any("HashAggregate" in line for line in plan[moved:scan])


def test_upsert_stream_goes_on_after_an_unrecorded_merge(spark, tmp_path):
    source = str(tmp_path / "in")
    for day in (1, 2, 3):
        rows = spark.range(4).selectExpr("cast(id as string) AS id", f"timestamp'2021-05-0{day} 00:00:00' AS updatedAt", f"'{day}' AS title")
        fields = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in meeting_plan.MEETING_SCHEMA.fields]
        rows.select(*fields).coalesce(1).write.mode("append").parquet(source)
    seen = []

    def stop_once(step, batch):
        seen.append((step, batch))
        if seen.count(("merged", 1)) == 1 and (step, batch) == ("merged", 1):
            raise RuntimeError("stopped here")

    run = lambda: feeds.upsert_stream(spark, source, str(tmp_path / "ck"), str(tmp_path / "out"), watch=stop_once)
    with pytest.raises(Exception, match="stopped here"):
        run()
    run()
    assert [b for s, b in seen if s == "merged"] == [0, 1, 1, 2]
    table = feeds.read_keyed_table(spark, str(tmp_path / "out")).collect()
    assert sorted(r.id for r in table) == ["0", "1", "2", "3"] and {r.title for r in table} == {"3"}
