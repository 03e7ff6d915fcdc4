"""Round trips through the file, archive, JSON, table, catalog and JDBC sources and sinks."""

import datetime as dt
import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from feedworks import sinks
from feedworks.plans import meetings as meeting_plan
from feedworks.sources import archives, files

SMALL = StructType([StructField("a", IntegerType()), StructField("b", StringType())])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_table_overwrite_replaces_contents(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "x"), (2, None)], SMALL)
    assert sinks.overwrite_table(df, path) == 2
    assert sinks.overwrite_table(df, path) == 2
    assert sorted(sinks.read_table(spark, path).collect()) == sorted(df.collect())


def test_missing_table_format_fails_instead_of_falling_back(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], SMALL)
    with pytest.raises(Exception, match="(?i)delta"):
        sinks.overwrite_table(df, str(tmp_path / "d"), "delta")


def test_single_csv_file_with_header(spark, tmp_path):
    path = str(tmp_path / "csv")
    df = spark.createDataFrame([(i, None if i % 3 == 0 else f"v{i}") for i in range(50)], SMALL).repartition(5)
    for _ in range(2):
        sinks.write_single_csv(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.schema(SMALL).option("header", True).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_single_csv_of_empty_input_is_header_only(spark, tmp_path):
    path = str(tmp_path / "empty")
    sinks.write_single_csv(spark.createDataFrame([], SMALL), path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert fh.read().strip() == "a,b"


def test_csv_tree_skips_upper_case_and_hidden_files(spark, tmp_path):
    root = str(tmp_path / "tree")
    _write(f"{root}/feed/2021/01/x y.csv", "a,b\n1,p\n2,q\n")
    _write(f"{root}/feed/2021/02/z.CSV", "a,b\n3,r\n")
    _write(f"{root}/feed/2021/02/_old.csv", "a,b\n4,s\n")
    _write(f"{root}/feed/2021/02/empty.csv", "a,b\n")
    _write(f"{root}/feed/2021/02/notes.txt", "hello\n")
    rows = files.read_csv_tree(spark, root, SMALL).collect()
    assert sorted((r.a, r.b, r.member) for r in rows) == [
        (1, "p", "feed/2021/01/x y.csv"), (2, "q", "feed/2021/01/x y.csv")]
    counts = files.member_row_counts(spark, root).collect()
    assert sorted((r.member, r.rows) for r in counts) == [
        ("feed/2021/01/x y.csv", 2), ("feed/2021/02/empty.csv", 0)]


def test_csv_tree_refuses_a_reordered_header(spark, tmp_path):
    root = str(tmp_path / "tree")
    _write(f"{root}/ok.csv", "a,b\n1,p\n")
    _write(f"{root}/swapped.csv", "b,a\nq,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        files.read_csv_tree(spark, root, SMALL).collect()


def test_read_by_name_binds_reordered_files_and_names_incomplete_ones(spark, tmp_path):
    root = str(tmp_path / "tree")
    _write(f"{root}/ok.csv", "a,b\n1,p\n")
    _write(f"{root}/swapped.csv", "b,a\nq,2\n")
    rows = files.read_csv_by_name(spark, root, SMALL).collect()
    assert sorted((r.a, r.b, r.member) for r in rows) == [(1, "p", "ok.csv"), (2, "q", "swapped.csv")]
    status = files.header_status(files.csv_headers(spark, root), ["a", "b"]).collect()
    assert sorted((r.member, r.status) for r in status) == [("ok.csv", "ok"), ("swapped.csv", "reordered")]
    _write(f"{root}/short.csv", "a\n3\n")
    with pytest.raises(ValueError, match="short.csv"):
        files.read_csv_by_name(spark, root, SMALL)


def test_zip_members_read_on_executors(spark, tmp_path):
    root = tmp_path / "zips"
    os.makedirs(root)
    with zipfile.ZipFile(root / "one.zip", "w") as zf:
        zf.writestr("f/2021/01/a.csv", "b,a\np,1\nq,2\n")
        zf.writestr("f/2021/01/b.CSV", "a,b\n9,z\n")
        zf.writestr("f/2021/01/readme.txt", "not data")
        zf.writestr("f/2021/01/header.csv", "a,b\n")
    with zipfile.ZipFile(root / "two.zip", "w") as zf:
        zf.writestr("f/2021/02/c.csv", 'a,b\n3,"x, y"\n4,\n')
    schema = StructType(SMALL.fields + [StructField("member", StringType())])
    rows = archives.read_zipped_csv(spark, str(root), schema).collect()
    assert sorted((r.a, r.b, r.member) for r in rows) == [
        (1, "p", "f/2021/01/a.csv"), (2, "q", "f/2021/01/a.csv"),
        (3, "x, y", "f/2021/02/c.csv"), (4, None, "f/2021/02/c.csv")]


def test_corrupt_archive_fails_naming_it(spark, tmp_path):
    root = tmp_path / "zips"
    os.makedirs(root)
    # Made-up bytes standing in for a damaged download.
    (root / "broken.zip").write_bytes(b"PK\x03\x04 this is not a zip archive")
    schema = StructType(SMALL.fields + [StructField("member", StringType())])
    with pytest.raises(Exception, match="broken.zip"):
        archives.read_zipped_csv(spark, str(root), schema).collect()


def test_json_lines_keep_malformed_and_rejected_values(spark, tmp_path):
    path = str(tmp_path / "m.json")
    # Made-up meeting lines: one valid, one malformed, one with a rejected timestamp.
    _write(path, "\n".join([
        '{"id": "a", "authorId": "u1", "createdAt": "2019-01-07 04:15:54", "lat": 1.5}',
        '{"id": "b", "authorId": ',
        '{"id": "c", "authorId": "u2", "createdAt": "07/01/2019 10h", "enabled": true}',
    ]) + "\n")
    rows = meeting_plan.read_meeting_export(spark, path, time_zone="UTC").collect()
    assert len(rows) == 3
    by_id = {r.id: r for r in rows}
    assert by_id["a"].createdAt == dt.datetime(2019, 1, 7, 4, 15, 54)
    assert by_id["c"].createdAt is None and by_id["c"].enabled is True
    assert [r for r in rows if r.id is None][0].asDict() == {f: None for f in rows[0].asDict()}


def test_catalog_overwrite_keeps_second_write_only(spark, tmp_path):
    name = f"scores_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "x")], SMALL)
    second = spark.createDataFrame([(2, "y"), (2, "y")], SMALL)
    sinks.overwrite_catalog_table(first, name)
    sinks.overwrite_catalog_table(second, name)
    assert sorted(sinks.select_all_sql(spark, name).collect()) == sorted(second.collect())


SCORES = "fname string, lname string, id long, score int, batch int"


def test_untidy_population_csv(spark, tmp_path):
    path = tmp_path / "population.csv"
    header = ("Code région,Nom de la région,Code département,Nom du département,"
              "Nombre d'arrondissements,Nombre de cantons,Nombre de communes,"
              "Population municipale,Population totale,")
    # Made-up departments in the published layout: BOM, CRLF, quoted grouped numbers.
    lines = [
        header,
        '84,Auvergne-Rhône-Alpes,01,Ain,4,23,393,"656,955","673,531",',
        '94,Corse,2A,Corse-du-Sud,2,,124,"158,507","162,421",',
        '94,Corse,2B,Haute-Corse,3,15,236,"181,933","186,733",',
        "1,Guadeloupe,971,Guadeloupe,2,,32,\"384,239\",\"390,253\",",
    ]
    path.write_bytes(("﻿" + "\r\n".join(lines) + "\r\n").encode("utf-8"))
    from feedworks.plans import population as pop_plan

    raw = pop_plan.read_population_csv(spark, str(path))
    assert "_c9" in raw.columns
    out = pop_plan.clean_population(raw).collect()
    assert [r.dept_code for r in out] == [1, 20, 20, 971]
    assert [r.pop_total for r in out] == [673531, 162421, 186733, 390253]
    assert [r.n_cantons for r in out] == [23, None, 15, None]
    assert out[1].region_name == "Corse" and out[0].region_name == "Auvergne-Rhône-Alpes"


def test_object_store_paths_map_to_arrow_schemes():
    from feedworks.sources.files import _ARROW_SCHEMES

    assert _ARROW_SCHEMES["s3a"] == "s3" and _ARROW_SCHEMES["s3n"] == "s3"
    fs, path = files._open_fs("file:///tmp/x y.csv")
    assert path == "/tmp/x y.csv" and type(fs).__name__ == "LocalFileSystem"


def test_population_csv_with_swapped_columns_loads_by_name(spark, tmp_path):
    from feedworks.plans import population as pop_plan

    path = tmp_path / "population.csv"
    # Made-up file whose first two columns are swapped.
    path.write_text(
        "Nom de la région,Code région,Code département,Nom du département,"
        "Nombre d'arrondissements,Nombre de cantons,Nombre de communes,"
        "Population municipale,Population totale,\nCorse,94,2A,Corse-du-Sud,2,,124,\"1\",\"2\",\n",
        encoding="utf-8",
    )
    row = pop_plan.read_population_csv(spark, str(path)).first()
    assert (row.region_code, row.region_name, row.dept_code, row.pop_total) == (94, "Corse", "2A", "2")
    path.write_text("Nom de la région,Code région\nCorse,94\n", encoding="utf-8")
    with pytest.raises(ValueError, match="(?s)population.csv lacks .*Code département"):
        pop_plan.read_population_csv(spark, str(path))


def test_csv_export_returns_text_unchanged(spark, tmp_path):
    texts = [" Fa ", "", None, 'say "hi"', "a\\b", "two\nlines", "x,y", "\t", '\\"', "é"]
    df = spark.createDataFrame(list(enumerate(texts)), SMALL)
    sinks.write_single_csv(df, str(tmp_path / "csv"))
    back = sinks.read_single_csv(spark, str(tmp_path / "csv"), SMALL)
    assert sorted(back.collect()) == sorted(df.collect())


def test_damage_within_a_zip_member_names_the_archive(spark, tmp_path):
    for name in ("good", "bad"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("m.csv", "a,b\n" + "".join(f"{i},text {i * 7919}\n" for i in range(5000)))
    raw = bytearray((tmp_path / "bad.zip").read_bytes())
    raw[len(raw) // 2 : len(raw) // 2 + 20] = b"\x00" * 20
    (tmp_path / "bad.zip").write_bytes(raw)
    with pytest.raises(Exception, match="bad.zip"):
        archives.read_zipped_csv(spark, str(tmp_path), SMALL).count()


def test_every_incomplete_csv_file_is_reported(spark, tmp_path):
    for i in range(25):
        _write(str(tmp_path / "tree" / f"f{i:02d}.csv"), "a\n1\n")
    with pytest.raises(ValueError) as error:
        files.read_csv_by_name(spark, str(tmp_path / "tree"), SMALL)
    assert all(f"f{i:02d}.csv lacks b" in str(error.value) for i in range(25))


def test_header_names_are_parsed_as_csv(spark, tmp_path):
    root = str(tmp_path / "tree")
    _write(f"{root}/q.csv", 'a,"b, with comma"\n1,x\n')
    got = files.csv_headers(spark, root).collect()
    assert got[0].columns == ["a", "b, with comma"]


def test_single_csv_without_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    """One large file must not be one task's work, and quotes within lines don't matter."""
    df = spark.range(20_000).select(F.col("id").cast("int").alias("a"), F.concat(F.lit('say "x", '), F.col("id")).alias("b"))
    path = str(tmp_path / "csv")
    sinks.write_single_csv(df, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = sinks.read_single_csv(spark, path, df.schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 1
        assert back.exceptAll(df).count() == 0 and back.count() == 20_000
        broken = df.limit(9).withColumn("b", F.lit("two\nlines"))
        sinks.write_single_csv(broken, path)
        assert sinks.read_single_csv(spark, path, df.schema).exceptAll(broken).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
