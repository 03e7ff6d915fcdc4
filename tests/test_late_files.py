"""Streams take files of any age, and refuse CSV files whose columns are swapped."""

import os

import pytest

from feedworks.plans import fires as fire_plan
from feedworks.streaming import feeds

COLUMNS = [f.name for f in fire_plan.VIIRS_FILE_SCHEMA.fields]


def _write(root, name, day, columns=COLUMNS):
    folder = os.path.join(root, "viirs", "2021", "01")
    os.makedirs(folder, exist_ok=True)
    values = {"detection_id": str(day), "latitude": "1.5", "longitude": "2.5", "acq_date": "2021-01-05", "acq_time": "10"}
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(",".join(columns) + "\n" + ",".join(values.get(c, "") for c in columns) + "\n")
    os.utime(os.path.join(folder, name), (1_600_000_000 + 86_400 * day,) * 2)


def test_file_older_than_a_week_is_ingested_once(spark, tmp_path):
    root, out = str(tmp_path / "land"), str(tmp_path / "out")
    ingest = lambda: feeds.ingest_fire_files(spark, root, ["viirs"], ["modis"], str(tmp_path / "ck"), out)
    _write(root, "new.csv", 20)
    ingest()
    _write(root, "late.csv", 10)
    ingest()
    ingest()
    assert sorted(r.detection_id for r in spark.read.parquet(out).collect()) == [10, 20]


def test_swapped_columns_fail_the_stream(spark, tmp_path):
    root = str(tmp_path / "land")
    swapped = [{"latitude": "longitude", "longitude": "latitude"}.get(c, c) for c in COLUMNS]
    _write(root, "swapped.csv", 1, swapped)
    with pytest.raises(Exception, match="swapped.csv"):
        feeds.ingest_fire_files(spark, root, ["viirs"], ["modis"], str(tmp_path / "ck"), str(tmp_path / "out"))
