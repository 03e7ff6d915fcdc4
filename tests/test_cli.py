"""The command line lists the jobs and writes a job's rows to a table."""

import pytest

from feedworks.__main__ import available_jobs, main
from tests.compare import data_dir


def test_lists_every_job_module():
    jobs = available_jobs()
    for name in ("meeting_feed", "population_feed", "fires_per_country", "scores_upsert"):
        assert name in jobs
    assert "raw_meetings" not in jobs


def test_runs_a_job_into_a_table(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["meetings_per_department", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 25


def test_unknown_job_is_a_usage_error():
    assert main(["no_such_job", "a", "b"]) == 2


def test_a_file_feed_runs_alone_and_names_itself_when_it_fails(spark, tmp_path):
    (tmp_path / "meetings").mkdir()
    (tmp_path / "meetings" / "part.json").write_text('{"id": "a", "authorZipCode": "75012", "authorType": "citizen"}\n{"id": "b"\n')
    out = str(tmp_path / "out")
    for _ in range(2):
        assert main(["feeds", str(tmp_path), out, "--only", "meetings"]) == 0
    assert spark.read.parquet(f"{out}/meetings").count() == 2
    assert {(r.authorDept, r["count"]) for r in spark.read.parquet(f"{out}/meetings_per_department").collect()} == {(75, 1), (None, 1)}
    with pytest.raises(RuntimeError, match="feed population failed"):
        main(["feeds", str(tmp_path), out, "--only", "population"])
