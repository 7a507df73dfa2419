"""Spark runtime helpers for reliable checkpointing and concurrent actions."""

import atexit
import pickle
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder on the storage that `spark.checkpoint.dir` names.

    Where the setting is missing, a local session gets a temporary folder that lasts as long as the
    process. A cluster is refused, because its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
            if not checkpoint_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or _create_temp_dir())
        return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="hostsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def job_folder(spark: SparkSession, name: str) -> str:
    """Return a unique job path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_sum(rows: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Return the checkpointed `rows` and the sum of `value_col`, computed as an observed metric in the same pass."""
    get_shared_dir(rows.sparkSession)
    observed_df = rows.observe("stored", F.sum(value_col).alias("total"))
    checkpointed_df = observed_df.checkpoint()
    # Read the metric from the executed plan, since a listener could miss the event that reports it.
    return (
        checkpointed_df,
        observed_df._jdf.queryExecution().observedMetrics().apply("stored").get(0) or 0,
    )


def with_fixed_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's file splits so its partitions stay stable across actions, even if the config or cluster changes."""
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per job or epoch, ignoring keys not in `schema`."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


class _SelfContainedPickle:
    """Cloudpickle wrapper that deserializes to the wrapped value, even where this package isn't installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast instances of this package's classes to all executors. The caller must limit their size."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
