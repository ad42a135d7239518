"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Time zone of the local calendar that days and hours are reported in.
DEFAULT_TZ = "Asia/Kolkata"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "storelens") -> SparkSession:
    """A local[N] session tuned for small inputs (tests, benchmarks, tools)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, a local session gets a fresh temporary folder; on a cluster,
    whose executors could not see it, this is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    ctx_dir = sc._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return ctx_dir.get()
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc._jsc.sc().getCheckpointDir().get()
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="storelens-ckpt-")
    sc.setCheckpointDir(local)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Checkpoints taken inside remember how their rows are partitioned, so that later steps need not shuffle them again.

    Adaptive execution decides on partitions as it runs, and its checkpoints forget them.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None) -> Iterator[None]:
    """What is started inside shuffles into ``number`` partitions; None leaves the session's own setting."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(number or before))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per context, as ``--py-files`` would.

    Functions that run on executors then load even where the package is not installed.
    """
    sc = spark.sparkContext
    if getattr(sc, "_storelens_shipped", False):
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="storelens-pyfiles-")) / package.name
    sc.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
    sc._storelens_shipped = True
