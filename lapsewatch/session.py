"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.errors import SetupError
from lapsewatch.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LIBRARY_ARCHIVE = "lapsewatch.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()

# Total buffer budget for the Parquet files that a task writes concurrently.
OPEN_FILES_BYTES = 64 * 2**20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one row per client, which is too large to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Model fitting and streaming run the same plans repeatedly, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile longer methods, and interpreting them is far slower than per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("lapsewatch").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it defaults to a temporary
    directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise SetupError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lapsewatch-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_workspace(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory and return its path. It is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).new_temporary().path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation on reuse or after executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet, which is smaller and supports column pruning."""
    path = f"{create_workspace(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def open_files(spark: SparkSession, num_writers: int) -> Iterator[None]:
    """Temporarily let each task write to ``num_writers`` partitions concurrently instead of sorting by partition.

    Parquet buffers one row group per open file and cannot spill it, so row groups are sized to share one budget.
    """
    # Add one because Spark falls back to sorting as soon as it reaches the writer limit.
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": num_writers + 1,
        "parquet.block.size": OPEN_FILES_BYTES // num_writers,
    }
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so that Python workers can import it without it being installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, create_workspace(spark))
        folder.write_bytes(LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{LIBRARY_ARCHIVE}")


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with at least one partition per core. Spark splits scans by input size, not by compute cost."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores)
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow so that the plan needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, so that the cluster is not idle while one commits.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
