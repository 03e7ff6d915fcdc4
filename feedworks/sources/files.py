"""File sources: CSV folder trees, JSON Lines, and CSV header checks.

Every reader declares its schema: inference costs a full extra pass over the
input and silently changes types between runs.  Files whose header matches
the schema are parsed by Spark's CSV reader; files whose columns come in
other orders are parsed by name with Arrow's CSV reader inside executor
tasks.  Either way the work is spread over the cluster, file by file.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedworks.session import refuse_any


#: Reading options that keep text as it was written: quotes doubled, and empty text apart from a missing value.
CSV_TEXT = {"escape": '"', "nullValue": "\u0001"}


def root_path(spark: SparkSession, path: str) -> str:
    """The path part of ``path`` once qualified by its file system (``/data/fires``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


_URI_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$"


def relative_path(file_col: Column, root: str, *, encoded: bool = True) -> Column:
    """Path of a file relative to the folder whose path part is ``root``.

    ``encoded`` columns (``_metadata.file_path``) hold escaped URIs; their
    escapes are undone first, protecting ``+`` which URL decoding would read
    as a space.  The binary-file source reports plain paths.
    """
    text = F.url_decode(F.replace(file_col, F.lit("+"), F.lit("%2B"))) if encoded else file_col
    path = F.regexp_extract(text, _URI_PATH, 2)
    return F.substring(path, len(root) + 2, 1 << 30)


def read_csv_tree(
    spark: SparkSession,
    root: str,
    schema: StructType,
    *,
    glob: str = "*.csv",
    path_column: str | None = "member",
    check_header: bool = True,
    folders: list[str] | None = None,
) -> DataFrame:
    """Read every CSV file under ``root`` whose name matches ``glob``, at any depth.

    Files need a header row.  ``glob`` is case-sensitive, so ``*.csv`` skips
    ``.CSV`` files; names starting with ``_`` or ``.`` are skipped as hidden.
    With ``check_header`` each file's header must list ``schema``'s names in
    order, and a file that does not fails the read naming the file
    (``enforceSchema=False``); see :func:`read_csv_by_name` for files whose
    columns come in other orders.  ``path_column`` receives each row's file
    path relative to ``root``.  ``folders`` limits the read to those
    sub-folders of ``root`` (paths stay relative to ``root``).
    """
    paths = [f"{root.rstrip('/')}/{f}" for f in folders] if folders else [root]
    df = (
        spark.read.schema(schema)
        .options(**CSV_TEXT)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    if path_column:
        base = root_path(spark, root)
        df = df.withColumn(path_column, relative_path(F.col("_metadata.file_path"), base))
    return df


def list_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Files under ``root`` matching ``glob`` at any depth: ``path`` (URI), ``member``, ``length``.

    File contents are not read: the binary-file source prunes its ``content``
    column when it is not selected.
    """
    base = root_path(spark, root)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select(
            F.col("path"),
            relative_path(F.col("path"), base, encoded=False).alias("member"),
            F.col("length"),
        )
    )


def member_row_counts(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every matching file under ``root`` with its number of data lines.

    Header-only files are listed with 0.  Data lines are counted by Spark's
    CSV reader, line by line, so every file's lines are counted in parallel.
    """
    files = list_files(spark, root, glob).select("member")
    # A one-column string schema parses every line; the header row is skipped.
    lines = (
        spark.read.schema(StructType([StructField("_line", StringType())]))
        .option("header", True)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(root)
        .select(relative_path(F.col("_metadata.file_path"), root_path(spark, root)).alias("member"))
        .groupBy("member")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        files.join(lines, "member", "left")
        .select("member", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


# Hadoop's names for object stores that pyarrow knows under another scheme.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _open_fs(uri: str):
    """A pyarrow file system and path for a Hadoop-style path string."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    scheme, sep, rest = uri.partition("://")
    if sep and scheme in _ARROW_SCHEMES:
        uri = f"{_ARROW_SCHEMES[scheme]}://{rest}"
    return pafs.FileSystem.from_uri(uri)


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        headers = []
        for uri in batch["path"]:
            filesystem, path = _open_fs(uri)
            with filesystem.open_input_stream(path) as stream:
                buf = b""
                while b"\n" not in buf:
                    chunk = stream.read(1 << 16)
                    if not chunk:
                        break
                    buf += chunk
            line = buf.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig")
            headers.append(line)
        names = [[c.strip() for c in next(csv.reader([h]), [])] for h in headers]
        yield pd.DataFrame(
            {"path": batch["path"], "member": batch["member"], "header": headers, "columns": names}
        )


def csv_headers(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """The header line of every matching CSV file, read on the executors.

    Only the first line of each file is read.  Columns: ``path``, ``member``,
    ``header`` (the raw line) and ``columns`` (its names).
    """
    files = list_files(spark, root, glob).select("path", "member")
    out = StructType(
        [StructField("path", StringType()), StructField("member", StringType()),
         StructField("header", StringType()), StructField("columns", ArrayType(StringType()))]
    )
    return files.mapInPandas(_first_lines, out)


def header_status(headers: DataFrame, expected: list[str]) -> DataFrame:
    """Compare each file's header names with ``expected``.

    ``ok``: same names in the same order; ``reordered``: same names, other
    order; ``missing``: an expected name is absent.  Extra names alone count
    as ``reordered`` since every expected column can still be loaded.
    """
    exp = F.array(*[F.lit(n) for n in expected])
    missing = F.size(F.array_except(exp, F.col("columns"))) > 0
    return headers.select(
        "path",
        "member",
        "columns",
        F.when(missing, "missing")
        .when(F.col("columns") == exp, "ok")
        .otherwise("reordered")
        .alias("status"),
    )


def _local_or_remote_stream(path: str, member: str):
    filesystem, p = _open_fs(path)
    return filesystem.open_input_stream(p)


def read_csv_by_name(
    spark: SparkSession,
    root: str,
    schema: StructType,
    *,
    glob: str = "*.csv",
    path_column: str | None = "member",
    partitions: int | None = None,
) -> DataFrame:
    """Read CSV files whose columns may come in any order, binding them by name.

    Headers are checked first (one line per file, on the executors): files
    lacking any of ``schema``'s columns fail the read, named in the message.
    Files are then spread over ``partitions`` tasks and each is parsed as a
    stream of Arrow batches, its columns matched by header name, so no list
    of files ever gathers on the driver and each file is read once.
    ``path_column`` receives each file's path relative to ``root``.
    """
    from feedworks.sources.archives import csv_batch_parser

    names = [f.name for f in schema.fields if f.name != path_column]
    lacking = F.array_except(F.array(*[F.lit(n) for n in names]), F.col("columns"))
    told = F.concat(F.coalesce(F.nullif("member", F.lit("")), "path"), F.lit(" lacks "), F.array_join(lacking, ", "))
    refuse_any(csv_headers(spark, root, glob).where(F.size(lacking) > 0).select(told), "CSV files lack expected columns")
    out = (
        StructType(list(schema.fields) + [StructField(path_column, StringType())])
        if path_column and path_column not in schema.fieldNames() else schema
    )
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = list_files(spark, root, glob).select("path", "member").repartition(n, "path")
    parser = csv_batch_parser(out, path_column, _local_or_remote_stream, lambda p, m: p)
    return listed.mapInArrow(parser, out)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    time_zone: str | None = None,
) -> DataFrame:
    """JSON Lines with a declared schema; nothing is inferred.

    A malformed line becomes an all-NULL row and a value the schema or the
    timestamp pattern rejects becomes NULL in that field only.  Declared
    NOT NULL fields are read as nullable, so such rows are kept.
    """
    reader = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", timestamp_format)
    )
    if time_zone:
        reader = reader.option("timeZone", time_zone)
    return reader.json(path)
