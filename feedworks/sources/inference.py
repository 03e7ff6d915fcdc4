"""CSV files without a declared schema: columns matched by name, types found from all values.

Files may list their columns in any order, and some may lack a few.  All files
are read in one scan that Spark can split, as text by position; each file's
header then says which name a position has.  A column gets the first type that
suits its values in every file, so a number with a decimal point in one file
doesn't lose the others' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedworks.session import materialize
from feedworks.sources.files import CSV_TEXT, csv_headers, relative_path, root_path

#: Types from narrow to wide, each with the bit that stands for it.
TYPES = {"int": 1, "bigint": 2, "double": 4, "date": 8, "string": 16}
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def fitting_types(text: Column) -> Column:
    """The bits of all types that hold ``text`` without loss; NULL for a missing value."""
    # Whole numbers, other numbers and days have no text in common, so the first pattern that fits decides.
    number, day = TYPES["double"], TYPES["date"]
    # A failed cast is slow, and large ids would fail one to int; so the range is checked instead.
    value = text.try_cast("bigint")
    whole = F.when(value.between(-(1 << 31), (1 << 31) - 1), TYPES["int"] + TYPES["bigint"] + number)
    whole = whole.when(value.isNotNull(), TYPES["bigint"] + number).otherwise(number)
    # Digits, signs and the point all sort before the colon, letters after it.
    fits = F.when(text >= ":", 0).when(text.rlike(_WHOLE), whole).when(text.rlike(_NUMBER), number)
    fits = fits.when(text.rlike(_DAY) & text.try_cast("date").isNotNull(), day).otherwise(0)
    return F.when(text.isNotNull(), fits + TYPES["string"])


def narrowest(bits: Column) -> Column:
    """The name of the first type in ``bits``."""
    chosen = F.when(bits.bitwiseAND(1) > 0, "int")
    for name, bit in list(TYPES.items())[1:]:
        chosen = chosen.when(bits.bitwiseAND(bit) > 0, name)
    return chosen


def _read_lines(spark: SparkSession, root: str, width: int, glob: str) -> DataFrame:
    """All data lines under ``root`` as text columns ``_p0``, ``_p1``, ... by position, and ``_file``, where each stands."""
    return (
        spark.read.schema(StructType([StructField(f"_p{i}", StringType()) for i in range(width)]))
        .options(**CSV_TEXT)
        .option("header", True)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(root)
        .withColumn("_file", F.col("_metadata.file_path"))
    )


def read_csv_text(spark: SparkSession, root: str, headers: DataFrame, names: list[str], width: int, glob: str = "*.csv") -> DataFrame:
    """All data lines under ``root`` as text columns ``names`` and ``member``; empty fields are NULL.

    ``headers`` is :func:`~feedworks.sources.files.csv_headers` of the same files
    and ``width`` the most columns that any of them has.
    """
    values = F.array(*[F.nullif(f"_p{i}", F.lit("")) for i in range(width)])
    lines = _read_lines(spark, root, width, glob).withColumn("member", relative_path(F.col("_file"), root_path(spark, root)))
    # Where each name stands is looked up once a file, not once a line.
    at = F.array(*[F.array_position("columns", F.lit(n)).cast("int") - 1 for n in names])
    placed = lines.select(values.alias("_values"), "member").join(headers.select("member", at.alias("_at")), "member")
    return placed.select(*[F.get("_values", F.get("_at", F.lit(i))).alias(n) for i, n in enumerate(names)], "member")


def column_types(spark: SparkSession, root: str, headers: DataFrame, width: int, glob: str = "*.csv") -> DataFrame:
    """One row for each column name of the files: ``column_name``, ``type``, ``file_types`` and ``files``.

    Takes the same ``headers`` and ``width`` as :func:`read_csv_text`.  Values are
    judged by position where they are read, so that only a row for each file, not
    its lines, meets the file's header.
    """
    bits = [F.bit_and(fitting_types(F.nullif(f"_p{i}", F.lit("")))) for i in range(width)]
    judged = _read_lines(spark, root, width, glob).groupBy("_file").agg(F.array(*bits).alias("_bits"))
    judged = judged.select(relative_path(F.col("_file"), root_path(spark, root)).alias("member"), "_bits")
    # A name that a header repeats stands for its first position.
    fits = F.get("_bits", F.array_position("columns", F.col("column_name")).cast("int") - 1)
    named = headers.join(judged, "member", "left").select("columns", "_bits", F.explode(F.array_distinct("columns")).alias("column_name"))
    each = named.where("column_name != ''").select("column_name", fits.alias("bits"))
    return each.groupBy("column_name").agg(
        F.coalesce(narrowest(F.bit_and("bits")), F.lit("string")).alias("type"),
        F.array_sort(F.collect_set(narrowest(F.col("bits")))).alias("file_types"),
        F.count("*").alias("files"),
    )


def infer_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """All CSV files under ``root`` as one typed table, and a report on its columns.

    The table has every column that any file has, in alphabetical order, and
    ``member``, each file's path below ``root``; a column that a file lacks is NULL
    there.  Text columns stay as they were written.  The report has one row for
    each column: ``column_name``, ``type``, ``file_types`` (the distinct types that
    single files would have given), ``files`` (how many have the column) and
    ``filled`` (its values in the table).  A column without values is ``string``.
    """
    # In few files, so that Spark sees how small this table is and doesn't move the lines to join them.
    headers = materialize(csv_headers(spark, root, glob).select("member", "columns").hint("rebalance"), "headers")
    width = headers.agg(F.max(F.size("columns"))).first()[0] or 1
    types = materialize(column_types(spark, root, headers, width, glob), "column-types")
    # One entry for each column of the table that is about to be built.
    found = types.agg(F.array_sort(F.collect_list(F.struct("column_name", "type")))).first()[0]
    names = [name for name, _ in found]
    text = read_csv_text(spark, root, headers, names, width, glob)
    if not names:
        return text, types.withColumn("filled", F.lit(0).cast("long"))

    table = text.select(*[F.col(f"`{n}`").cast(kind).alias(n) for n, kind in found], "member")
    filled = table.agg(*[F.count(f"`{n}`").alias(f"_{i}") for i, n in enumerate(names)])
    filled = filled.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_{i}").alias("filled")) for i, n in enumerate(names)])))
    return table, types.join(filled, "column_name", "left").select("column_name", "type", "file_types", "files", "filled")
