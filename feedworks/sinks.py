"""Sinks: tables at a path, single-file CSV exports, catalog tables and JDBC.

Writers take the caller's DataFrame and destination and add nothing the
caller did not ask for.  Row counts for "rows written" messages are taken
with ``observe`` during the write itself, instead of a second pass.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.sources.files import CSV_TEXT

log = logging.getLogger(__name__)

#: How often a database load is tried until the database holds exactly the rows sent.
LOADS = 3


def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    partition_by: list[str] | None = None,
) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written.

    ``fmt`` is any installed table format (``parquet``, ``delta``, ...).  A
    format whose connector is missing fails; it never falls back to another.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode("overwrite")
    if partition_by:
        # Replace the whole folder, not only the partitions present in ``df``.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.save(path)
    rows = int(obs.get["rows"])
    log.info("%d rows written to %s table %s", rows, fmt, path)
    return rows


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The latest state of the table at ``path``."""
    return spark.read.format(fmt).load(path)


def write_single_csv(df: DataFrame, path: str, *, header: bool = True, files: int = 1) -> None:
    """Replace the folder ``path`` with exactly one CSV part file (plus markers), or up to ``files``.

    Upstream work stays parallel: only the rows that reach the sink are moved
    to the writing tasks.  NULL is written as an empty field, empty text as
    quotes, and all other text as it is, outer spaces and line breaks included;
    :func:`read_single_csv` gives the same rows back.
    """
    writer = df.repartition(files).write.mode("overwrite").option("header", header).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_single_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_single_csv` wrote with a header.

    Spark can split a file between tasks only where every row is one line.  A
    line break within a text leaves a line with an odd number of quotes; only
    then is each file read as a whole.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # Lines of blanks can be rows only if there is a single column; otherwise they can't occur.
    whole = len(schema) == 1 or bool(spark.read.text(path).where(quotes % 2 == 1).take(1))
    return spark.read.schema(schema).options(**CSV_TEXT).option("header", True).option("multiLine", whole).csv(path)


def overwrite_catalog_table(df: DataFrame, name: str) -> None:
    """Create or replace the managed table ``name`` with ``df``'s rows."""
    df.write.mode("overwrite").saveAsTable(name)


def quote_identifier(name: str) -> str:
    """Quote a (possibly dotted) table name for Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def select_all_sql(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` from a catalog table, through Spark SQL."""
    return spark.sql(f"SELECT * FROM {quote_identifier(name)}")


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    *,
    batch_size: int = 1000,
    connections: int = 8,
) -> int:
    """Append ``df`` to a database table, all rows or none, and return the rows sent.

    The rows are first loaded into a table of their own, over at most
    ``connections`` connections, then inserted into the target by the database
    in one transaction.  A lost connection or a key violation leaves the target
    as it was.  A task that is run again after it committed loads its rows
    twice; such a load is thrown away and repeated.  Credentials stay in
    ``properties`` and are never logged.
    """
    spark = df.sparkSession
    target = spark.read.jdbc(url, table, properties=properties).columns
    named = {c.lower(): c for c in target}
    rows = df.select(*[F.col(c).alias(named.get(c.lower(), c)) for c in df.columns])
    connection, quote = _connect(spark, url, table, properties)
    columns = ", ".join(quote(c) for c in rows.columns)
    try:
        for _ in range(LOADS):
            loaded = f"{table}_load_{uuid.uuid4().hex[:12]}"
            try:
                sent = _load(rows.coalesce(connections), url, loaded, properties, batch_size)
                held = spark.read.jdbc(url, loaded, properties=properties).count()
                if held == sent:
                    _insert(connection, f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {loaded}")
                    return sent
                log.warning("%d rows sent to %s, but it holds %d; loading again", sent, loaded, held)
            finally:
                if _has_table(connection, loaded):
                    connection.createStatement().executeUpdate(f"DROP TABLE {loaded}")
    finally:
        connection.close()
    raise RuntimeError(f"{LOADS} loads for {table} held other rows than were sent; nothing was appended")


def _load(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int) -> int:
    """Write ``rows`` to a new database table and return how many were sent."""
    obs = Observation("rows_loaded")
    sent = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    sent.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)
    return int(obs.get["rows"])


def _insert(connection, statement: str) -> None:
    """Run one statement in a transaction of its own."""
    connection.setAutoCommit(False)
    try:
        connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _has_table(connection, table: str) -> bool:
    """Whether the database has the table, whose name may include a schema, in whatever case it keeps names."""
    *schema, name = table.split(".")[-2:]
    spelled = [str, str.upper, str.lower]
    return any(connection.getMetaData().getTables(None, case(schema[0]) if schema else None, case(name), None).next() for case in spelled)


def _connect(spark: SparkSession, url: str, table: str, properties: dict[str, str]):
    """A database connection of Spark's own making, and its way to quote a name."""
    jvm = spark.sparkContext._jvm
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(url, table, jvm.PythonUtils.toScalaMap(properties))
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return dialect.createConnectionFactory(options).apply(-1), dialect.quoteIdentifier
