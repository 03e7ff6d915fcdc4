"""Structured Streaming versions of the meeting and fire feeds.

Every query keeps its progress (and any aggregation or de-duplication state)
in a checkpoint folder, so a stopped or killed run resumes where it left off.
Runs use ``trigger(availableNow=True)``: they process what has arrived, in
bounded micro-batches, and stop -- the shape of a scheduled ingest job.  For
large de-duplication or aggregation state, run the session with the RocksDB
state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.functions.fires import assemble_datetime
from feedworks.operators.keyed import latest_per_key
from feedworks.plans import fires as fire_plan
from feedworks.plans import meetings as meeting_plan
from feedworks.sources.files import CSV_TEXT, relative_path, root_path


#: Files may arrive at any age.  Spark's default skips those over a week older than the newest one seen.
ANY_AGE = "36500d"


def parquet_stream(spark: SparkSession, source: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def csv_stream(spark: SparkSession, root: str, folder: str, schema: StructType,
               files_per_batch: int | None = None, glob: str = "*.csv") -> DataFrame:
    """CSV files with a header arriving anywhere under ``root/folder``, with ``member`` set.

    Files are found by recursive listing filtered by ``glob`` (case-sensitive)
    rather than by a path pattern, which would be expanded level by level.
    ``member`` is each file's path relative to ``root``.  A folder that does
    not exist yet is created empty, so a feed can start before its first file.
    Columns are checked against the header: a file that has them in another
    order fails the stream, named in the error, and can be loaded with
    :func:`feedworks.sources.files.read_csv_by_name`.
    """
    _ensure_folder(spark, f"{root.rstrip('/')}/{folder}")
    reader = (
        spark.readStream.schema(schema).options(**CSV_TEXT).option("header", True)
        .option("enforceSchema", False).option("maxFileAge", ANY_AGE)
        .option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.csv(f"{root.rstrip('/')}/{folder}")
    return df.withColumn("member", relative_path(F.col("_metadata.file_path"), root_path(spark, root)))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def replace_each_batch(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that replaces the table at ``target`` with each batch.

    Meant for complete-mode aggregates: every batch carries the whole,
    small, result, and a replayed batch rewrites the same rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return sink


# -- meetings ---------------------------------------------------------------


def department_counts_stream(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    files_per_batch: int | None = 1,
) -> None:
    """Running meeting counts per department, replaced in ``target`` after each batch."""
    stream = parquet_stream(spark, source, meeting_plan.MEETING_SCHEMA, files_per_batch)
    counts = meeting_plan.clean_meetings(stream).groupBy("authorDept").agg(
        F.count(F.lit(1)).alias("count")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_each_batch(target))
    _run(writer, checkpoint)


def dedup_stream(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    files_per_batch: int | None = 1,
) -> None:
    """Forward each non-NULL meeting id once to the Parquet folder ``target``.

    Seen ids live in the query's state store; the file sink's commit log
    makes each batch land exactly once, so a restart never emits an id twice.
    """
    stream = parquet_stream(spark, source, meeting_plan.MEETING_SCHEMA, files_per_batch)
    first = stream.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    writer = first.writeStream.outputMode("append").format("parquet").option("path", target)
    _run(writer, checkpoint)


def read_keyed_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The current state of a keyed table written by :func:`upsert_stream`.

    The table is a log of changed rows, one folder per micro-batch; the
    current row of a key is its latest version in the log, found with the
    same rule the stream merges by.  None before the first batch.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    changes = spark.read.parquet(target).drop("batch")
    return latest_per_key(changes, ["id"], meeting_plan.version_time())


def compact_keyed_table(spark: SparkSession, target: str, output: str, fmt: str = "parquet") -> int:
    """Write the current state of an upsert stream's table to ``output``, one row per id.

    Readers of the compacted copy skip the change log; run it on a schedule,
    not inside the stream.  Returns the rows written.
    """
    from feedworks import sinks

    current = read_keyed_table(spark, target)
    if current is None:
        raise ValueError(f"no committed batches under {target}")
    return sinks.overwrite_table(current, output, fmt)


def upsert_stream(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    files_per_batch: int | None = 1, watch: Callable[[str, int], None] | None = None,
) -> None:
    """Keep a table keyed by meeting id at each meeting's latest version.

    The merge happens in the stream's state store: a streaming aggregation
    keeps, per id, the row with the greatest version time (ties by a hash of
    the row), so the result does not depend on batch boundaries.  Each
    micro-batch emits only the ids it changed, which are written to the
    table folder under their batch id; a replayed batch rewrites its own
    folder, so stops and restarts change nothing.  A batch costs work in
    proportion to its own rows, never to the whole table.

    ``watch`` is called with ``"merging"`` before a batch reaches the table and
    with ``"merged"`` after it, each time with the batch's number.  Spark records
    a batch's progress only after that.  If ``watch`` raises an error, the stream
    ends with it there, and the next run goes on from the recorded progress.
    """
    stream = parquet_stream(spark, source, meeting_plan.MEETING_SCHEMA, files_per_batch)
    cleaned = meeting_plan.clean_meetings(stream).where(F.col("id").isNotNull())
    columns = cleaned.columns
    version = meeting_plan.version_time()
    order = F.struct(
        version.isNotNull().alias("_has"), version.alias("_v"),
        F.xxhash64(*[F.col(c) for c in columns]).alias("_h"),
    )
    latest = cleaned.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_row")
    ).select("_row.*")

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        if watch:
            watch("merging", batch_id)
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        if watch:
            watch("merged", batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)


# -- fires ------------------------------------------------------------------


def _feed_stream(spark: SparkSession, root: str, folders: list[str], schema: StructType,
                 files_per_batch: int | None) -> DataFrame:
    parts = [csv_stream(spark, root, f, schema, files_per_batch) for f in folders]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fire_streams(spark: SparkSession, root: str, viirs_folders: list[str], modis_folders: list[str],
                 files_per_batch: int | None = 1) -> tuple[DataFrame, DataFrame]:
    """Both feeds' CSV files under one ``root``, each feed in its own top-level folders."""
    viirs = _feed_stream(spark, root, viirs_folders, fire_plan.VIIRS_FILE_SCHEMA, files_per_batch)
    modis = _feed_stream(spark, root, modis_folders, fire_plan.MODIS_FILE_SCHEMA, files_per_batch)
    return viirs, modis


def ingest_fire_files(
    spark: SparkSession, root: str, viirs_folders: list[str], modis_folders: list[str],
    checkpoint: str, target: str, files_per_batch: int | None = None,
) -> None:
    """Append the normalised rows of fire files not yet ingested to ``target``, then stop.

    The file source remembers which files it has read and the file sink
    commits each batch once, so reruns after a crash neither skip nor repeat
    a file; ingested rows are never rewritten.  ``files_per_batch`` bounds
    each micro-batch (per feed) when a backlog has built up.
    """
    viirs, modis = fire_streams(spark, root, viirs_folders, modis_folders, files_per_batch)
    union = fire_plan.union_feeds(
        fire_plan.normalize_viirs(fire_plan.csv_members_only(viirs)),
        fire_plan.normalize_modis(fire_plan.csv_members_only(modis)),
    )
    writer = union.writeStream.outputMode("append").format("parquet").option("path", target)
    _run(writer, checkpoint)


def country_month_stream(
    spark: SparkSession, root: str, viirs_folders: list[str], modis_folders: list[str],
    checkpoint: str, target: str, files_per_batch: int | None = 1,
) -> None:
    """Running detections per country and month of ``acq_date``, all rows counted."""
    viirs, modis = fire_streams(spark, root, viirs_folders, modis_folders, files_per_batch)
    cols = ["country", "acq_date", "member"]
    rows = viirs.select(*cols).unionByName(modis.select(*cols))
    counts = (
        fire_plan.csv_members_only(rows)
        .groupBy("country", F.trunc("acq_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_each_batch(target))
    _run(writer, checkpoint)


def hourly_counts_stream(
    spark: SparkSession, root: str, viirs_folders: list[str], modis_folders: list[str],
    checkpoint: str, target: str, lateness: str = "3 days", files_per_batch: int | None = 1,
) -> None:
    """Hourly detections per country, kept up to date while files arrive.

    The event time is the assembled acquisition time.  Rows older than the
    watermark (latest event time seen minus ``lateness``) are dropped, and
    the state of hours behind it is released, which bounds the state.  Each
    micro-batch writes the hours it changed under its batch id (a replay
    rewrites the same folder); :func:`read_hourly_counts` gives the current
    count of every hour, including the ones still open.
    """
    viirs, modis = fire_streams(spark, root, viirs_folders, modis_folders, files_per_batch)
    cols = ["country", "acq_date", "acq_time", "member"]
    rows = fire_plan.csv_members_only(viirs.select(*cols).unionByName(modis.select(*cols)))
    timed = rows.select(
        "country",
        assemble_datetime("acq_date", "acq_time").cast("timestamp").alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy("country", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("detections"))
        .select(
            "country",
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "detections",
        )
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current detections per country and hour from :func:`hourly_counts_stream`.

    A count only grows from one batch to the next, so the current value of an
    hour is the largest one written.
    """
    changes = spark.read.parquet(target)
    return changes.groupBy("country", "hour_start", "hour_end").agg(
        F.max("detections").alias("detections")
    )
