"""Session settings and the shared working folder for durable job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for.  Shuffle partitions and file split
# size are meant to be raised together with the cluster size; AQE coalesces
# small shuffles and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "moodwire",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` is left to the cluster's own setting unless given:
    it should grow with the data (a few hundred MB per shuffle partition),
    and AQE merges partitions that turn out small.  Local runs pass the
    core count.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage (HDFS, S3, ...), so
    state written below it survives the loss of any executor.  Only when it
    is unset, as in local tests, a fresh private folder is created and
    registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder: job state must "
                               "survive the loss of any machine")
        configured = tempfile.mkdtemp(prefix="moodwire-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/moodwire/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's file system API
    so that the same call works for local, HDFS and object-store paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _entries(spark: SparkSession, path: str) -> list:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(hpath)) if fs.exists(hpath) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return sorted(st.getPath().getName() for st in _entries(spark, path) if st.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all that lies in ``path`` (empty when it does not exist)."""
    return sorted(st.getPath().getName() for st in _entries(spark, path))


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder through Hadoop's file system API."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(to_path(source), to_path(target)):
        raise OSError(f"could not rename {source} to {target}")


def age_files_by_name(spark: SparkSession, path: str) -> None:
    """Set the modification times of the data files in ``path``, a millisecond
    apart, so that their order by time is their order by name."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((st for st in fs.listStatus(hpath) if not st.getPath().getName().startswith(("_", "."))),
                   key=lambda st: st.getPath().getName())
    start = max((st.getModificationTime() for st in files), default=0)
    for i, st in enumerate(files):
        fs.setTimes(st.getPath(), start + i, -1)


def path_version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of what lies at ``path``; it
    changes when a table there is rewritten or gets more files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(hpath)))
