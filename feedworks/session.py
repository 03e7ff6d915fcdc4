"""Where jobs keep intermediate tables, and small session conveniences."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Scratch folders written since :func:`materialize_only` began, if it is at work.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach.  Only a local-mode session with none set gets a private
    temporary folder, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedworks-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`scratch_root` (not created yet)."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_scratch(df: DataFrame, name: str) -> str:
    """Write ``df`` once as Parquet to a new folder under the scratch root; return the folder."""
    path = new_work_dir(df.sparkSession, name)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    Cuts lineage like a reliable checkpoint, but computes the plan only once
    and keeps a columnar copy with statistics for the plans that follow.
    """
    return df.sparkSession.read.parquet(write_scratch(df, name))


def materialize_only(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`materialize` the table that ``build`` returns, and delete what it wrote on the way.

    For jobs with large intermediate tables: these would otherwise stay as long
    as the result may still have to be computed from them.
    """
    outer = _WRITTEN.get()
    own: list[str] = []
    token = _WRITTEN.set(own)
    try:
        df = build()
        path = new_work_dir(df.sparkSession, name)
        df.write.parquet(path)
    finally:
        _WRITTEN.reset(token)
    for folder in own:
        drop_scratch(df.sparkSession, folder)
    if outer is not None:
        outer.append(path)
    return df.sparkSession.read.parquet(path)


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this job wrote with :func:`write_scratch` in this run.

    Only for folders the caller made itself and no remaining plan reads.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet input table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def refuse_any(bad: DataFrame, message: str, error: type[Exception] = ValueError) -> None:
    """Raise ``error`` if ``bad``, a table of one column, has any rows.

    The error gives their number, the first hundred, and the table that holds them all.
    """
    path = write_scratch(bad, "refused")
    found = bad.sparkSession.read.parquet(path)
    count = found.count()
    if not count:
        drop_scratch(bad.sparkSession, path)
        return
    names = [str(r[0]) for r in found.orderBy(found.columns[0]).limit(100).collect()]
    raise error(f"{message} ({count}, all listed in {path}): " + ", ".join(names))
