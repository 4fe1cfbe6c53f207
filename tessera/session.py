"""Session helpers: a well-configured local session and the shared work folder.

Jobs never pick a machine-local scratch folder on their own. Every folder that
must survive an executor loss (checkpoints, published tables, saved models)
lives under the folder the cluster names in ``spark.checkpoint.dir``.  Only
when that setting is absent -- a laptop or a test run -- do we create one.
"""

from __future__ import annotations

import contextlib
import tempfile
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings a production session should carry; tests and the benchmark use them
# as well so that local plans look like cluster plans.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized to the input volume, for a cluster session builder.

    Shuffle partitions are set so a partition of the largest shuffle holds
    about ``target_partition_bytes`` before AQE coalesces small ones; scans
    split files into ``target_partition_bytes`` pieces; skewed join partitions
    above four times the target are split.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    settings = dict(RECOMMENDED_CONF)
    settings.update({
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    })
    return settings


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "tessera") -> SparkSession:
    """A local session with the recommended settings (for tests and demos)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders, while the block runs, with a few tasks per core instead of one per folder or file.

    For sources of very many small files: each task reports to the driver,
    whatever little it lists.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  If neither is set, a local-mode session gets a fresh scratch
    folder; a cluster session raises, since executors cannot share local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster "
                           "(jobs keep checkpoints and published tables there)")
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """Folder under the shared folder where a job publishes its tables."""
    return f"{shared_dir(spark)}/tables/{job}"
