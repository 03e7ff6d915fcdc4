"""ZIP archives of CSV files, unpacked on the executors.

Archives are listed first (only their central directory is read), one row per
member; members are then spread over tasks and each one is parsed as a stream
of Arrow batches, so no task holds a whole archive or a whole member in
memory and nothing is extracted to disk.  A deflate stream cannot be split,
so one member is the unit of parallelism.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedworks.sources.files import _open_fs

MEMBER_SCHEMA = StructType(
    [
        StructField("archive", StringType(), False),
        StructField("member", StringType(), False),
        StructField("size", LongType(), False),
    ]
)


def _open_archive(uri: str) -> zipfile.ZipFile:
    filesystem, path = _open_fs(uri)
    handle = filesystem.open_input_file(path)
    try:
        return zipfile.ZipFile(handle)
    except (zipfile.BadZipFile, OSError, EOFError) as err:
        handle.close()
        raise ValueError(f"corrupt ZIP archive: {uri}: {err}") from err


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for uri in batch["path"]:
            with _open_archive(uri) as zf:
                for info in zf.infolist():
                    if not info.is_dir():
                        rows.append((uri, info.filename, info.file_size))
        yield pd.DataFrame(rows, columns=["archive", "member", "size"])


def list_archive_members(
    spark: SparkSession, archives: str | list[str], glob: str = "*.zip"
) -> DataFrame:
    """One row per file inside each archive: ``archive`` URI, ``member`` name, ``size``.

    ``archives`` is a folder (searched at any depth), a file or a list of
    them.  A corrupt archive fails the job with its path in the message.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(archives)
        .select("path")
    )
    return paths.mapInPandas(_list_members, MEMBER_SCHEMA)


def csv_batch_parser(schema: StructType, name_column: str | None, open_stream, label):
    """A ``mapInArrow`` function parsing CSV streams into ``schema``, binding columns by name.

    Input batches carry ``archive`` and ``member`` (or any two keys that
    ``open_stream(a, m)`` turns into a readable binary stream, and
    ``label(a, m)`` into a name for messages).  Every file needs a header;
    one lacking a schema column fails naming the file.  Empty files add
    nothing.  ``name_column``, if in ``schema``, receives ``member``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    data_fields = [f for f in schema.fields if f.name != name_column]
    out_schema = to_arrow_schema(schema)
    data_schema = to_arrow_schema(StructType(data_fields))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import csv as pacsv

        convert = pacsv.ConvertOptions(
            column_types={f.name: f.type for f in data_schema},
            include_columns=[f.name for f in data_schema],
            include_missing_columns=False,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        for batch in batches:
            for key, member in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist()
            ):
                try:
                    with open_stream(key, member) as stream:
                        reader = pacsv.open_csv(stream, convert_options=convert)
                        for chunk in reader:
                            arrays = []
                            for field in out_schema:
                                if field.name == name_column:
                                    arrays.append(pa.array([member] * chunk.num_rows, pa.string()))
                                else:
                                    arrays.append(chunk.column(field.name).cast(field.type))
                            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)
                except (pa.ArrowException, zipfile.BadZipFile, zlib.error, EOFError, OSError) as err:
                    # Damage within a member shows while it is unpacked: a bad checksum, stream or end.
                    if "Empty CSV file" in str(err):
                        continue
                    raise ValueError(f"{label(key, member)}: {err}") from err

    return parse


@contextmanager
def _archive_member_stream(archive: str, member: str):
    with _open_archive(archive) as zf, zf.open(member) as stream:
        yield stream


def read_zipped_csv(
    spark: SparkSession,
    archives: str | list[str],
    schema: StructType,
    *,
    member_suffix: str = ".csv",
    member_column: str | None = "member",
    partitions: int | None = None,
) -> DataFrame:
    """Rows of every CSV member of the archives, typed by ``schema``.

    Members whose name ends in ``member_suffix`` (case-sensitive) are read;
    others are skipped.  Each member needs a header; columns bind by name.
    ``member_column``, if named in ``schema``, receives the member's name.
    Members are hash-spread over ``partitions`` tasks (default: the session's
    shuffle partitions).
    """
    members = list_archive_members(spark, archives).where(
        F.col("member").endswith(member_suffix)
    )
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = members.repartition(n, "archive", "member").select("archive", "member")
    parser = csv_batch_parser(
        schema, member_column, _archive_member_stream, lambda a, m: f"{a}!{m}"
    )
    return spread.mapInArrow(parser, schema)
