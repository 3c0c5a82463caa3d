"""Session helpers: the shared work folder and a local session for development.

Jobs that write tables (staged ratings, models, neighbour tables, streaming
progress) write under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. The folder is read from the session; nothing here
falls back to a machine-local folder when it is unset.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the ``spark.checkpoint.dir`` setting, which is stable across
    applications, else the SparkContext's checkpoint folder. Makes sure RDD
    and MLlib checkpoints go there too. Raises if neither is set, because a
    cluster job must not guess a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def _code_key() -> str:
    """A hash of this package's source, so tables staged by other code are never reused."""
    h = hashlib.sha1()
    base = os.path.dirname(os.path.abspath(__file__))
    for dirpath, _, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(dirpath, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:8]


CODE_KEY = _code_key()


def _listing(spark: SparkSession, folder: str) -> list[str]:
    """Name, size and time of every input file, from the file system that holds them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = []
    for entry in files.listStatus(path):
        inside = files.listStatus(entry.getPath()) if entry.isDirectory() else [entry]
        found += [f"{entry.getPath().getName()}/{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in inside]
    return sorted(found)


def input_key(spark: SparkSession, folder: str) -> str:
    """A short key for an input folder, its files and this code, used to name derived tables.

    New or changed input files give a new key, so tables derived from the old
    ones are not reused.
    """
    parts = [folder.rstrip("/"), CODE_KEY, *_listing(spark, folder)]
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """Path of a derived table for the inputs in ``folder``."""
    return "/".join([checkpoint_root(spark), "cinerank", input_key(spark, folder), *parts])


def local_session(app: str = "cinerank", cores: int | str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local-mode session for development and tests.

    Sets ``spark.checkpoint.dir`` only when the caller gives one and the
    session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
