"""Cluster runtime utilities: shared scratch space, checkpoints, caching and concurrent actions."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from liftgauge.errors import InputError, TimeLimitError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Exceptions that fail a job step but leave the session usable.
STEP_ERRORS = (InputError, TimeLimitError, PySparkException, Py4JJavaError)

_CONCURRENT_ACTIONS = 8
_CANCEL_INTERVAL_SECONDS = 0.2
_SETTINGS_LOCK = threading.Lock()

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="liftgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution (AQE) cannot choose one.

    Uses the session's setting. In local mode, defaults to one partition per core if it is unset.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(PARTITIONS_SETTING, None) is None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(table.sparkSession)
    checkpointed = table.checkpoint()
    # If AQE produced a single partition, an explicit coalesce lets later steps avoid a shuffle.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def stored(table: DataFrame, label: str, release_shuffles: bool = False) -> DataFrame:
    """Materialize a large DataFrame as Parquet: a checkpoint with compression and column pruning.

    The upstream shuffle files are no longer needed afterwards. With ``release_shuffles``, Spark
    deletes them immediately instead of at its next garbage collection.
    """
    spark = table.sparkSession
    path = new_run_folder(spark, label)
    with ExitStack() as stack:
        if release_shuffles:
            stack.enter_context(_SETTINGS_LOCK)
            stack.enter_context(configured(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}))
        table.write.parquet(path, compression="zstd")
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session with its own views and a copy of the current config plus ``settings``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        # Non-Spark keys are file system options, such as credentials.
        is_non_spark_key = not key.startswith("spark.")
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or is_non_spark_key
        ):
            session.conf.set(key, value)
    return session


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """On timeout, cancel only the jobs started in this block and raise ``TimeLimitError``."""
    sc = spark.sparkContext
    tag = f"liftgauge-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly: a query runs several jobs, and the timeout may expire between them.
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield
    except STEP_ERRORS:
        if not timed_out.is_set():
            raise
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)
    if timed_out.is_set():
        raise TimeLimitError(f"cancelled at the time limit of {seconds:g} seconds")


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse across actions, and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        table.persist().count()
        yield table
    finally:
        table.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    They inherit the caller's job group and tags, so cancelling the caller's jobs cancels them too.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def self_contained(function: Callable) -> Callable:
    """Register the function's module to be pickled by value, so its code is sent to the workers.

    Executors then do not need this package installed, so the function must not depend on it.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def describe_error(error: Exception) -> str:
    """Return a one-line error message without the stack trace."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.getMessage() or cause.toString()
    else:
        message = str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
