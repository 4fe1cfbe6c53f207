"""Reading input tables and publishing output tables.

Inputs are Parquet tables named ``<folder>/<name>.parquet`` and are always read
with their declared schema.

Outputs are published as immutable snapshots: every run writes a new folder
``<root>/<name>/v-<run>`` and readers take the newest snapshot whose write
committed (its ``_SUCCESS`` marker exists).  A rerun therefore replaces what
readers see without appending to it, a crashed run is never visible, and no
job ever deletes a folder it did not just create.
"""

from __future__ import annotations

import contextlib
import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_dir
from tessera.sources import schemas

SNAPSHOT_PREFIX = "v-"


def table_path(folder: str, name: str) -> str:
    """Path of input table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def _new_snapshot_name() -> str:
    return f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, name: str,
            partition_by: Sequence[str] = (), fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return its folder."""
    path = f"{root.rstrip('/')}/{name}/{_new_snapshot_name()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed snapshot of ``name``, or None."""
    jvm, table_dir, fs = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(table_dir):
        return None
    committed = []
    for status in fs.listStatus(table_dir):
        child = status.getPath()
        if (status.isDirectory() and child.getName().startswith(SNAPSHOT_PREFIX)
                and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))):
            committed.append(child.getName())
    if not committed:
        return None
    return f"{root.rstrip('/')}/{name}/{max(committed)}"


def read_published(spark: SparkSession, root: str, name: str,
                   fmt: str = "parquet") -> DataFrame:
    """The newest committed snapshot of table ``name`` under ``root``."""
    path = latest_snapshot(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot of {name!r} under {root}")
    return spark.read.format(fmt).load(path)


_SCOPES = threading.local()  # per thread: a stack of lists of stage folders


def _open_scopes() -> list[list[str]]:
    if not hasattr(_SCOPES, "stack"):
        _SCOPES.stack = []
    return _SCOPES.stack


@contextlib.contextmanager
def stage_scope(spark: SparkSession):
    """Remove, when the block succeeds, the stage folders ``materialize`` made inside it.

    For whole jobs whose results are published and read back from their
    snapshots: once those are written, the intermediate stages are no longer
    read.  Only folders created inside this block are removed.
    """
    made: list[str] = []
    _open_scopes().append(made)
    try:
        yield
    finally:
        _open_scopes().pop()
    jvm = spark.sparkContext._jvm
    for path in made:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint and survives executor
    loss, since the data sits in shared storage; it is one plain Parquet write,
    and later stages read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stages/{label}-{_new_snapshot_name()}"
    df.write.mode("errorifexists").parquet(path)
    if _open_scopes():
        _open_scopes()[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)
