"""Session settings and the shared work folder.

Jobs write their outputs and lineage cuts under the folder the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
unit test) is a fresh scratch folder created and registered.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # remove lineage-cut files once the DataFrames that wrote them are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, registering a scratch checkpoint folder if none is set.

    A cluster names the shared folder in ``spark.checkpoint.dir``; that value
    is always used as given.  Without it, an existing checkpoint directory's
    parent is reused; a new scratch folder is made only in local mode, since
    executors on other machines could not read a folder local to the driver.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3, ...)")
    scratch = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(scratch)
    return scratch


def work_root(spark: SparkSession) -> str:
    """The folder under which jobs write their outputs."""
    return ensure_checkpoint_dir(spark)


def run_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A new, uniquely named output folder for one run of ``job``.

    It lies under ``parent`` when given, else under the shared work folder.
    Jobs only ever overwrite inside such a fresh folder, so nothing that
    existed before the run is replaced.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    base = parent.rstrip("/") if parent else f"{work_root(spark)}/tessera-runs"
    return f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder in the shared work folder for the steps of one run of ``job``; it is deleted at the end."""
    folder = run_dir(spark, job)
    try:
        yield folder
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
