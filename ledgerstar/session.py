"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI casts, UTC wall clock, adaptive execution
# with skew splitting for hot accounts and documents, and removal of
# checkpoint files once the data they hold is no longer referenced.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "ledgerstar", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``shuffle_partitions`` a local session deals shuffled data into 8
    parts; a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    try:
        value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) so
    every executor sees it.  Only a local-mode session without one gets a
    fresh folder of its own.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerstar-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_workspace(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder.

    Each call returns a fresh path, so runs never overwrite each other.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerstar/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that touches the local file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath)]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file: it is there or not, never half written.  An existing file stays as it is."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath)


def _marker_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all complete files of a marker, unordered."""
    folder, name = path.rsplit("/", 1)
    return [int(n[len(name) + 1:]) for n in file_names(spark, folder) if n.startswith(name + ".") and n[len(name) + 1:].isdigit()]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file or supersede it.

    Each write adds a file with the next number, completed aside and then
    renamed to a name that was free; the highest number counts.  No older file
    is touched, so a stop at any point leaves the old content or the new.
    """
    jvm = spark.sparkContext._jvm
    number = max(_marker_numbers(spark, path), default=0) + 1
    target = jvm.org.apache.hadoop.fs.Path(f"{path}.{number:06d}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    stream = fs.create(tmp, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not move marker into place: {target}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Latest content of a marker, or None when it was never written."""
    number = max(_marker_numbers(spark, path), default=None)
    if number is None:
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}.{number:06d}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    lines = []
    while (line := reader.readLine()) is not None:
        lines.append(line)
    reader.close()
    return "\n".join(lines)


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)


__all__ = [
    "RECOMMENDED_CONF", "build_session", "checkpoint_dir", "ensure_checkpoint_dir",
    "run_workspace", "local_path", "path_exists", "file_names", "create_empty", "write_marker", "read_marker",
    "join_path",
]
