"""The catalog overwrite against a Hive metastore, in a process of its own."""

import os
import subprocess
import sys
import textwrap


def test_overwrite_twice_in_a_hive_catalog(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        from feedworks import sinks

        spark = (
            SparkSession.builder.master("local[2]")
            .config("spark.ui.enabled", "false")
            .config("spark.sql.warehouse.dir", {str(tmp_path / "warehouse")!r})
            .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                    "jdbc:derby:;databaseName={tmp_path / "metastore"};create=true")
            .enableHiveSupport()
            .getOrCreate()
        )
        assert spark.conf.get("spark.sql.catalogImplementation") == "hive"
        first = spark.createDataFrame([("Ana", "ROSE", 1, 10)], "fname string, lname string, id long, score int")
        second = spark.createDataFrame([("Bo", "LI", 2, 20), ("Bo", "LI", 2, 20)], first.schema)
        sinks.overwrite_catalog_table(first, "scores")
        sinks.overwrite_catalog_table(second, "scores")
        rows = sorted(tuple(r) for r in sinks.select_all_sql(spark, "scores").collect())
        assert rows == [("Bo", "LI", 2, 20), ("Bo", "LI", 2, 20)], rows
        print("ok")
    """)
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
