"""Spark session configuration, shared scratch storage, caching and checkpointing."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A single quality report generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_INITIAL_SHUFFLE_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# About a million stored price rows, which take on the order of 100 MB in a hash table or sort.
_BYTES_PER_TASK = 8 * 2**20


def build_session(
    app_name: str = "mintcurve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults; ``settings`` takes precedence."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Only a local session may omit the checkpoint directory; it falls back to a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="mintcurve-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/mintcurve/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss.

    Writing Parquet gives downstream plans accurate size statistics and enables pruning.
    """
    spark = rows.sparkSession
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    rows.write.parquet(checkpoint_path)
    return spark.read.schema(rows.schema).parquet(checkpoint_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but with ``DISK_ONLY`` storage, for results that grow with the input."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per directory.

    An explicit session setting takes precedence.
    """
    return _temporary_conf_default(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete an action's shuffle files as soon as the action completes.

    Otherwise they remain until the JVM garbage-collects their plan, and accumulate across the
    steps of a job. An explicit session setting takes precedence.
    """
    return _temporary_conf_default(spark, _SHUFFLE_CLEANUP_KEY, True)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of a plan's inputs. Unknown sizes use Spark's very large default."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate a partition count from the plan's input size.

    Return ``None`` if the size is unknown or the count does not exceed the default parallelism.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    num_partitions = math.ceil(input_bytes / _BYTES_PER_TASK)
    is_size_known = input_bytes < spark._jconf.defaultSizeInBytes()
    return (
        num_partitions
        if is_size_known and num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def tune_partitions_for(table_df: DataFrame) -> None:
    """Tune the session's scan and shuffle partitions to the size of a table's files.

    Spark sizes partitions by compressed bytes, but price rows are twenty times larger in memory.
    The settings are not restored, because lazy plans run after their caller returns. Partition
    sizes only ever decrease, and a table that needs at most one task per core changes nothing.
    """
    spark = table_df.sparkSession
    if not (num_partitions := estimate_partition_count(table_df)):
        return
    conf = spark.conf
    shuffle_partitions = conf.get(_INITIAL_SHUFFLE_PARTITIONS_KEY, None) or conf.get(
        _SHUFFLE_PARTITIONS_KEY
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = parse_bytes(
        conf.get(_ADVISORY_PARTITION_SIZE_KEY, None) or str(_BYTES_PER_TASK)
    )
    conf.set(
        _MIN_SCAN_PARTITIONS_KEY,
        max(num_partitions, int(conf.get(_MIN_SCAN_PARTITIONS_KEY, None) or 0)),
    )
    conf.set(
        _INITIAL_SHUFFLE_PARTITIONS_KEY, max(num_partitions, int(shuffle_partitions))
    )
    conf.set(_ADVISORY_PARTITION_SIZE_KEY, min(_BYTES_PER_TASK, advisory_bytes))
    # Spark ignores the initial partition count unless AQE partition coalescing is enabled.
    if any(conf.get(setting).lower() == "false" for setting in _AQE_COALESCE_KEYS):
        conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, int(conf.get(_SHUFFLE_PARTITIONS_KEY))),
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
