"""Session set-up and the shared work folder.

Jobs that write tables (archives, published buckets, models, stream sinks and checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``.  When that setting
is absent, as in a local run, one fresh folder is made and set once for the session.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for rendered times, ANSI arithmetic, adaptive execution
# with skew handling and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "moodcast", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults (UI off, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **SESSION_DEFAULTS, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` or the context's one.

    Only when neither is set (a local run) is a folder made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="moodcast-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_down(rows: DataFrame, name: str) -> DataFrame:
    """Rows stored in the work folder and read back.

    Tables they come from can then be replaced, and a lost executor costs no recomputation.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file (not a folder) on the cluster file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


@dataclass(frozen=True)
class Lease:
    """The right to write a table until ``expires`` (epoch milliseconds); later leases have higher numbers."""

    spark: SparkSession
    folder: str
    number: int
    expires: int
    owner: str

    def others(self) -> list[tuple[int, int]]:
        """Number and expiry of all other leases that were not given back."""
        return [(number, expires) for number, expires, owner in _leases(self.spark, self.folder) if owner != self.owner]

    def check(self) -> None:
        """Refuse to go on if the lease has expired or a later one was given out.  Call it right before writing."""
        if _now() >= self.expires or any(number >= self.number for number, _ in self.others()):
            raise RuntimeError(f"the lease on {self.folder} has passed to another writer or expired")


def _leases(spark: SparkSession, folder: str) -> list[tuple[int, int, str]]:
    fs, hadoop_folder = _hadoop_path(spark, folder)
    parts = [status.getPath().getName().split("-") for status in fs.listStatus(hadoop_folder)]
    return [(int(number), int(expires), owner) for number, expires, owner in parts]


def _now() -> int:
    return time.time_ns() // 1_000_000


@contextmanager
def exclusive_writer(spark: SparkSession, table_path: str, minutes: float = 60):
    """Hold a lease on a table, so that only one writer at a time replaces its parts.

    A second writer fails at once.  A writer that crashed keeps others out only until its lease
    expires; if it comes back later, ``check`` stops it.  Leases are empty files in a folder beside the table, named by
    number, expiry and owner.  A writer first puts down its own and then looks for others, so of two that
    start together at most one goes on.  On exit it removes the file that it made.
    """
    folder = table_path.rstrip("/") + ".leases"
    fs, hadoop_folder = _hadoop_path(spark, folder)
    fs.mkdirs(hadoop_folder)
    now = _now()
    number = max([now, *(number + 1 for number, _, _ in _leases(spark, folder))])
    lease = Lease(spark, folder, number, now + int(minutes * 60_000), uuid.uuid4().hex)
    _, own = _hadoop_path(spark, f"{folder}/{lease.number}-{lease.expires}-{lease.owner}")
    if not fs.createNewFile(own):
        raise RuntimeError(f"{own} exists already")
    try:
        if any(expires > _now() for _, expires in lease.others()):
            raise RuntimeError(f"another writer holds a lease on {table_path}")
        yield lease
    finally:
        fs.delete(own, False)
