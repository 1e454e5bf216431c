"""Versioned Parquet tables with publish-on-success.

Parquet has no MERGE or atomic overwrite. A table here is a folder of
immutable versions ``v=<id>``; a version becomes visible only when its marker
``_published/<id>`` exists, and the marker is created after the data write
finished. A failed or interrupted write therefore never changes what readers
see, and re-running a job writes a new version instead of mutating an old one.

File system calls go through Hadoop's FileSystem API so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered as the checkpoint
    folder. On a cluster an unset setting is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="taskweave-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/taskweave/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def new_version_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A Parquet table at ``root`` whose versions are published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def _marker(self, version: str) -> str:
        return f"{self.root}/_published/{version}"

    def versions(self) -> list[str]:
        fs, p = _fs(self.spark, f"{self.root}/_published")
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def current_version(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(self.version_path(version))

    def read_all(self, schema=None) -> DataFrame:
        """Every published version together, for tables that grow by appending
        one version per batch."""
        paths = [self.version_path(v) for v in self.versions()]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no published version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)

    def write(self, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, version: str | None = None) -> str:
        """Write ``df`` as a new version and publish it; returns the version id.

        A given ``version`` id is idempotent: if it is already published the
        write is skipped, so a replayed micro-batch does not publish twice.
        """
        version = version or new_version_id()
        if version in self.versions():
            return version
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        fs, marker = _fs(self.spark, self._marker(version))
        fs.mkdirs(marker.getParent())
        fs.createNewFile(marker)
        return version


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None,
            sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new published version of ``target`` and read it back.

    Reading back cuts the lineage: later stages start from the stored files
    instead of recomputing the whole plan after an executor loss.
    """
    table = VersionedTable(df.sparkSession, target)
    table.write(df, partition_by=partition_by, sort_within=sort_within)
    return table.read()


def write_csv(df: DataFrame, target: str) -> str:
    """Write ``df`` as CSV with a header (doubled quotes inside values)."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(target)
    return target


def stored_copy(df: DataFrame, name: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later stages start from the files (keeping column pruning and filter
    pushdown), and a lost executor re-reads them instead of recomputing the
    lineage.
    """
    return publish(df, run_dir(df.sparkSession, name), sort_within=sort_within)
