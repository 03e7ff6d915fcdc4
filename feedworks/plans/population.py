"""The department population feed: recode codes, parse grouped numbers, report.

The source CSV has a byte-order mark, accented headers, quoted numbers with a
comma as thousands separator and a trailing comma that Spark reads as an
empty ``_c9`` column.  Corsica's ``2A`` and ``2B`` both become 20, so the
cleaned code is not a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from feedworks import sinks
from feedworks.functions.parsing import grouped_int, recode_department
from feedworks.operators.summaries import with_reasons
from feedworks.sources.files import read_csv_by_name

# Header names in the published CSV, mapped to the names used downstream.
CSV_HEADER_NAMES = {
    "Code région": "region_code",
    "Nom de la région": "region_name",
    "Code département": "dept_code",
    "Nom du département": "dept_name",
    "Nombre d'arrondissements": "n_arrondissements",
    "Nombre de cantons": "n_cantons",
    "Nombre de communes": "n_communes",
    "Population municipale": "pop_municipal",
    "Population totale": "pop_total",
}


# The published CSV's columns in file order, under the names used downstream.
# Codes and populations stay text here: the cleaning step parses them.
POPULATION_CSV_SCHEMA = StructType(
    [
        StructField("region_code", IntegerType()),
        StructField("region_name", StringType()),
        StructField("dept_code", StringType()),
        StructField("dept_name", StringType()),
        StructField("n_arrondissements", IntegerType()),
        StructField("n_cantons", IntegerType()),
        StructField("n_communes", IntegerType()),
        StructField("pop_municipal", StringType()),
        StructField("pop_total", StringType()),
    ]
)


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """The published CSV, one file or a folder of them, with its columns found by header name.

    Their order doesn't matter, nor do other columns.  The blank one that the
    trailing commas make is ``_c9``, always NULL, as in the raw table.  A file that lacks a column fails the read, both
    named in the message.
    """
    published = StructType([StructField(name, StringType()) for name in CSV_HEADER_NAMES])
    rows = read_csv_by_name(spark, path, published, glob="*", path_column=None)
    types = {f.name: f.dataType for f in POPULATION_CSV_SCHEMA.fields}
    found = [F.col(f"`{name}`").cast(types[own]).alias(own) for name, own in CSV_HEADER_NAMES.items()]
    return rows.select(*found, F.lit(None).cast("string").alias("_c9"))


def population_feed_from_csv(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The whole feed: the published CSV cleaned into the table at ``table``, replaced and read back."""
    write_population_feed(read_population_csv(spark, path), table, fmt)
    return sinks.read_table(spark, table, fmt)


def clean_population(raw: DataFrame) -> DataFrame:
    """Codes to int (``2A``/``2B`` to 20), populations to int, the empty ``_c9`` dropped."""
    replaced = {
        "dept_code": recode_department("dept_code"),
        "pop_municipal": grouped_int("pop_municipal"),
        "pop_total": grouped_int("pop_total"),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in raw.columns if c != "_c9"]
    return raw.select(*cols)


def write_population_feed(raw: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Clean and replace the table at ``path``; returns the rows written."""
    return sinks.overwrite_table(clean_population(raw), path, fmt)


def dept_code_recode(raw: DataFrame) -> DataFrame:
    """Each raw department code with its integer recoding."""
    return raw.select("dept_code", recode_department("dept_code").alias("code"))


def grouped_number_parse(raw: DataFrame) -> DataFrame:
    """Each raw code with both population figures parsed from grouped text."""
    return raw.select(
        "dept_code",
        grouped_int("pop_municipal").alias("pop_municipal"),
        grouped_int("pop_total").alias("pop_total"),
    )


def region_totals(feed: DataFrame) -> DataFrame:
    """Per region: first name by code point, department rows, summed populations."""
    return feed.groupBy("region_code").agg(
        F.min("region_name").alias("region_name"),
        F.count(F.lit(1)).alias("departments"),
        F.sum(F.col("pop_municipal").cast("long")).alias("pop_municipal"),
        F.sum(F.col("pop_total").cast("long")).alias("pop_total"),
    )


def population_rules() -> list:
    """Validation rules over cleaned values, in reporting order."""
    return [
        ("bad_code", F.col("_code").isNull()),
        ("bad_number", F.col("_mun").isNull() | F.col("_tot").isNull()),
        ("municipal_above_total", F.col("_mun") > F.col("_tot")),
        ("missing_cantons", F.col("n_cantons").isNull()),
    ]


def population_check(raw: DataFrame) -> DataFrame:
    """Raw rows breaking a rule: their raw ``dept_code`` and the rules broken, in order."""
    cleaned = raw.select(
        "dept_code",
        "n_cantons",
        recode_department("dept_code").alias("_code"),
        grouped_int("pop_municipal").alias("_mun"),
        grouped_int("pop_total").alias("_tot"),
    )
    return with_reasons(cleaned, population_rules()).select("dept_code", "reasons")


def folded_department(code):
    """Three-digit overseas codes (971-976) folded to their first two digits (97)."""
    return F.when(code >= 100, (code / 10).cast("int")).otherwise(code)


def population_by_folded_department(feed: DataFrame) -> DataFrame:
    """Total population per folded department code (one row per code)."""
    return feed.groupBy(folded_department(F.col("dept_code")).alias("dept")).agg(
        F.sum(F.col("pop_total").cast("long")).alias("population")
    )
