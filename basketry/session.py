"""Session helpers: recommended settings, reliable checkpoints and job work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only once its measured size is under the threshold), splits skewed
# shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Streams keep one entry for every key of the feed: on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "basketry", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster's ``spark.checkpoint.dir`` is used when set. Otherwise a folder under the
    warehouse directory (shared storage on a cluster) is chosen and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/basketry-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once (an eager
    ``checkpoint()`` of an uncached plan runs it twice), stores columns rather than rows, and
    gives adaptive execution the real table size. It survives executor loss. The table stays
    until ``remove_table`` is called on the returned DataFrame's path or the folder is cleared.
    """
    return materialize(df)[0]


def materialize(df: DataFrame) -> tuple[DataFrame, str]:
    """(table read back, its path) of ``df`` written once to a fresh folder under the checkpoint folder."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/basketry-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a folder written by ``materialize`` in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs when the caller gives none.

    ``spark.basketry.workDir`` wins; otherwise a folder beside the checkpoints is used.
    """
    configured = spark.conf.get("spark.basketry.workDir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/basketry-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
