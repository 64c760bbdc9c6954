"""SparkSession helpers and the shared directory for intermediate job results."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import write_bytes

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Ticks compress so well that a megabyte of shuffle data takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single load overflows the default codegen cache, which would recompile every class.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_package: set[str] = set()
_active_setting_overrides: dict[tuple[int, str], tuple[str | None, int]] = {}
_settings_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results."""
    config = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName("tickloom").config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs without a configured location."""
    return f"{get_shared_dir(spark)}/tickloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = f"{new_work_dir(spark)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last overlapping ``with`` block exits."""
    key = (id(spark), name)
    with _settings_lock:
        original, ref_count = _active_setting_overrides.get(key) or (
            spark.conf.get(name, None),
            0,
        )
        _active_setting_overrides[key] = (original, ref_count + 1)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            _, ref_count = _active_setting_overrides.pop(key)
            if ref_count > 1:
                _active_setting_overrides[key] = (original, ref_count - 1)
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


def run_together(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to make use of otherwise idle cores."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]
