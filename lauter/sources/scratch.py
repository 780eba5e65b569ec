"""Working storage that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lauter.errors import MissingSettingError
from lauter.session import preferring
from lauter.sources.tables import write_and_read_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Let Spark delete shuffle files once a table is written, without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared scratch directory."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch directory, truncating the lineage."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write a Parquet table, which suits joins, large results and loops.

    Spark can then prune columns and plan with the actual size: it broadcasts the table if it is
    below the session's threshold and shuffles it otherwise. A checkpoint keeps the size estimate
    of its original plan, which grows without bound over repeated joins.
    """
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_and_read_table(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def reusing(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by all jobs inside a ``with`` block.

    The data is cached on executor disks, not in memory, and each job deletes its shuffle files to
    free space. Partitions on a lost executor are recomputed from the source.
    """
    try:
        with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage, setting it if needed."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current = sc.getCheckpointDir()
    if configured and (
        current is None or urlsplit(configured).path.rstrip("/") not in current
    ):
        sc.setCheckpointDir(configured)
    elif current is None:
        sc.setCheckpointDir(_create_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    """Create a temporary directory that is deleted on process exit. Only allowed in local mode."""
    if not master.startswith("local"):
        raise MissingSettingError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lauter-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
