"""Session helpers: the shared work folder and the numeric settings the jobs rely on."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and stream progress.

    On a cluster this is ``spark.checkpoint.dir`` (or the context's checkpoint folder), which
    must be a shared file system.  Only when neither is set and Spark runs on one machine, a
    fresh temporary folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="tabular-ml-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later steps do not recompute it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bytes of dense feature vectors that one task should build at most.
VECTOR_BYTES = 256 * 1024 * 1024


def spread_vectors(df: DataFrame, width: int, key: str = "customerID", task_bytes: int = VECTOR_BYTES) -> DataFrame:
    """Deal ``df`` by ``key`` to more partitions if vectors of ``width`` numbers for its rows need them.

    Rare categories add slots as the table grows, so its vectors grow faster than its files, by
    whose size Spark splits it.
    """
    parts = -(-df.count() * width * 8 // task_bytes)
    return df.repartition(parts, key) if parts > df.rdd.getNumPartitions() else df


# Target bytes per shuffle partition and per input split: large enough to amortize task
# overhead, small enough to sort and aggregate within one executor core's memory share.
PARTITION_BYTES = 128 * 1024 * 1024
# Every map task reports the size of every shuffle partition to the driver, so beyond this many
# partitions their number grows only with the square root of the input.
EVEN_PARTITIONS = 8192
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Runtime SQL settings for jobs reading about ``input_bytes`` of Parquet.

    Shuffle partitions follow the data size up to about 1 TB and its square root from there
    (about 82,000 for 100 TB); AQE merges the small ones.  Streams keep the number that they
    start with for each state store, so start them in a session with its own setting.  Skewed join
    partitions are split, and the change-feed de-duplication state lives in RocksDB on local
    disk instead of the executor heap.
    """
    even = -(-int(input_bytes) // partition_bytes)
    partitions = max(200, even if even <= EVEN_PARTITIONS else math.ceil(math.sqrt(even * EVEN_PARTITIONS)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int) -> None:
    """Set ``scale_settings`` on the session (all are runtime SQL settings)."""
    for key, value in scale_settings(input_bytes).items():
        spark.conf.set(key, value)
