"""Where jobs keep their written tables.

Every job that cuts lineage or publishes a table writes it under the shared folder the
cluster names in ``spark.checkpoint.dir``. A local session without that setting gets a
fresh folder of its own, so tests and single-machine runs work unchanged; on a cluster the
setting is required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, taken from the session's checkpoint setting."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their intermediate and published tables there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def input_name(data_dir: str) -> str:
    """One name for an input folder: a URI as it is, a local path from the root."""
    return data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", data_dir) else os.path.abspath(data_dir)


def input_state(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple:
    """Size, number of files and time of change of the named tables, to notice new input."""
    state = []
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            content = files.getContentSummary(path)
            changed = files.getFileStatus(path).getModificationTime()
            state.append((table, content.getLength(), content.getFileCount(), changed))
    return tuple(state)


def dataset_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder under the work root that belongs to one input directory."""
    tag = hashlib.sha1(input_name(data_dir).encode()).hexdigest()[:12]
    return "/".join([work_root(spark), "ratewise", tag, *parts])


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for intermediate tables of one run."""
    return "/".join([work_root(spark), "ratewise", "scratch", f"{name}-{uuid.uuid4().hex[:12]}"])


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what is there) and read it back.

    Used to cut lineage between expensive stages: the plan after this point starts from
    the written files, which survive executor loss, unlike a local checkpoint.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        # With a file open for each of a few partitions, tasks need not sort their rows first.
        with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8"):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the number of rows written, observed during the
    write instead of counted by a second job."""
    observed = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    written = materialize(df.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    return written, int(observed.get["rows"])


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Runs what is inside with a setting of the session changed, and then puts it back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def publish_version(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as a new version folder under ``base`` and returns its path.

    The version is entered in the list of published ones only after it was written whole, and
    readers (``read_published``) take the newest on that list. A write that stops half-way
    leaves them with the previous version.
    """
    version = time.time_ns()
    path = f"{base}/version={version}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    listed = df.sparkSession.range(1).select(F.lit(version).alias("version"))
    listed.write.mode("append").parquet(f"{base}/published")
    return path


def published_versions(spark: SparkSession, base: str) -> list[int]:
    """The versions written whole by ``publish_version`` under ``base``, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/published")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    return sorted(row["version"] for row in spark.read.parquet(f"{base}/published").collect())


def read_published(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """A version written by ``publish_version`` under ``base``, the newest one by default."""
    if version is None:
        version = spark.read.parquet(f"{base}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{base}/version={version}")
