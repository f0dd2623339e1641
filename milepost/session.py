"""Spark session creation, scoped configuration and the shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.files import Folder

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()
_SCRATCH_NAMES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any session."""
    builder = SparkSession.builder.appName("milepost")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent actions concurrently, waiting for all before raising the first failure."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="milepost-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once to the shared directory, so that it survives executor loss."""
    if df not in _CHECKPOINTS:
        get_shared_dir(df.sparkSession)
        _CHECKPOINTS.add(df := df.checkpoint())
    return df


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but use Parquet to allow column pruning and predicate pushdown.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    dir_name = Folder.new_name("scratch")
    path = f"{get_shared_dir(df.sparkSession)}/{dir_name}"
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    checkpointed_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _SCRATCH_NAMES[checkpointed_df] = dir_name
    return checkpointed_df


def release(df: DataFrame) -> None:
    """Delete the files of a :func:`checkpoint_to_parquet` result that is no longer needed.

    This is a no-op for any other DataFrame.
    """
    if dir_name := _SCRATCH_NAMES.pop(df, None):
        Folder(df.sparkSession, get_shared_dir(df.sparkSession)).remove_own(dir_name)
