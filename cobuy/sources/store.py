"""Tables that jobs write: snapshots, snapshots with changes, append-only batches.

All rely only on Spark's file commit protocol: a write job creates its
``_SUCCESS`` marker after every task has committed, so a folder without the
marker is an unfinished write and readers ignore it.

* ``SnapshotTable`` replaces its contents by writing a complete new version
  next to the old one; readers take the newest committed version.  A job
  stopped midway leaves the previous version whole and readable.
* ``LayeredTable`` is a snapshot table that later runs change in part: each
  writes a numbered layer on top of the last complete version.
* ``BatchTable`` grows by batches written to ``batch=<id>`` folders; readers
  take the union of committed batches.  Writing a batch id that is already
  committed does nothing, so replaying a batch after a failure is harmless.

Every write goes to a folder of its own, so nothing is overwritten.

Nothing here deletes data: superseded versions stay on storage until an
operator removes them.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, root: str) -> list[str]:
    """Names of the direct children of ``root``; empty when it does not exist."""
    fs, hpath = _hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    fs, hpath = _hadoop_fs(spark, f"{folder.rstrip('/')}/{SUCCESS}")
    return bool(fs.exists(hpath))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Jobs keep their tables and streaming progress under it.  It is read from
    the ``spark.checkpoint.dir`` setting, or else from the SparkContext
    (``setCheckpointDir``); there is no machine-local fallback.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return directory.rstrip("/")


def use_shared_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``DataFrame.checkpoint`` at the shared checkpoint folder.

    The SparkContext keeps its own setting when one exists; otherwise it
    takes the folder named by ``spark.checkpoint.dir``.
    """
    directory = shared_work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(directory)
    return directory


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder, unique to this run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_work_dir(spark)}/cobuy/{label}/{stamp}-{uuid.uuid4().hex[:8]}"


class SnapshotTable:
    """A table replaced as a whole by publishing complete versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed_versions(self) -> list[str]:
        return [
            name
            for name in list_children(self.spark, self.root)
            if name.startswith("v=") and is_committed(self.spark, f"{self.root}/{name}")
        ]

    def current_path(self) -> str | None:
        versions = self.committed_versions()
        return f"{self.root}/{versions[-1]}" if versions else None

    def replace(self, df: DataFrame) -> str:
        """Writes ``df`` as the new version; returns its folder."""
        path = f"{self.root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(path)


@dataclass(frozen=True, order=True)
class Layer:
    """A committed write of a ``LayeredTable``: complete, or a change on top."""

    number: int
    complete: bool
    path: str
    mark: str | None = None


class LayeredTable(SnapshotTable):
    """A snapshot table whose later versions may be written as changes.

    Complete versions lie in ``v=<number>-<run>`` and changes in
    ``c=<number>-<run>``; a ``-<mark>`` may follow, in which a job keeps how
    far it got, so that rows and progress are committed together.  The table
    consists of its newest complete version and the changes with larger
    numbers.  What a change means for the rows below it is up to the reader.

    A table computed from another one takes over its numbers.  Comparing the
    newest numbers then tells how much of the other table it reflects, also
    after a run that stopped between the two.
    """

    def layers(self) -> list[Layer]:
        """The layers that make up the table, oldest first."""
        found = []
        for name in list_children(self.spark, self.root):
            parts = re.fullmatch(r"([vc])=(\d+)-[0-9a-f]{8}(?:-(\w+))?", name)
            if parts and is_committed(self.spark, f"{self.root}/{name}"):
                found.append(Layer(int(parts[2]), parts[1] == "v", f"{self.root}/{name}", parts[3]))
        found.sort()
        base = max((i for i, layer in enumerate(found) if layer.complete), default=None)
        if base is None:
            return found
        return [found[base], *(c for c in found[base + 1 :] if c.number > found[base].number)]

    def newest(self) -> Layer | None:
        return max(self.layers(), default=None)

    def _write(self, kind: str, df: DataFrame, number: int | None, mark: str | None) -> int:
        number = time.time_ns() if number is None else number
        name = f"{kind}={number:020d}-{uuid.uuid4().hex[:8]}{f'-{mark}' if mark else ''}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        return number

    def replace(self, df: DataFrame, number: int | None = None, mark: str | None = None) -> int:
        """Publishes ``df`` as a complete version; returns its number."""
        return self._write("v", df, number, mark)

    def change(self, df: DataFrame, number: int | None = None, mark: str | None = None) -> int:
        """Publishes ``df`` on top of the present layers; returns its number."""
        return self._write("c", df, number, mark)

    def read(self, schema: str | None = None, after: int | None = None) -> DataFrame:
        """The rows of all layers, or of those with a number above ``after``.

        ``schema`` is needed where there may be no layer yet.
        """
        paths = [layer.path for layer in self.layers() if after is None or layer.number > after]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)

    @staticmethod
    def layer_number() -> Column:
        """The number of the layer that a row read from the table comes from."""
        return F.regexp_extract("_metadata.file_path", r".*/[vc]=(\d+)-[^/]*/[^/]*$", 1).cast("long")


class BatchTable:
    """An append-only table made of committed batches.

    Batch ``k`` lives in ``batch=<k>/attempt=<unique>``: every write attempt
    gets a folder of its own, so a stopped attempt's files are never reused
    or removed, and readers take the first committed attempt of each batch.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: dict[str, str] | None = None):
        """``partition_by`` maps partition column names to their SQL types;
        each batch is written partitioned by them, so reads filtered on
        them skip the other folders."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = dict(partition_by or {})

    @staticmethod
    def batch_folder_name(batch_id: int) -> str:
        return f"batch={batch_id}"

    def _committed_attempt(self, batch_folder: str) -> str | None:
        for name in list_children(self.spark, f"{self.root}/{batch_folder}"):
            path = f"{self.root}/{batch_folder}/{name}"
            if name.startswith("attempt=") and is_committed(self.spark, path):
                return path
        return None

    def committed_paths(self) -> dict[int, str]:
        """Batch id -> folder of its committed attempt."""
        paths = {}
        for name in list_children(self.spark, self.root):
            if name.startswith("batch="):
                attempt = self._committed_attempt(name)
                if attempt is not None:
                    paths[int(name.split("=", 1)[1])] = attempt
        return paths

    def committed_batches(self) -> list[int]:
        return sorted(self.committed_paths())

    def has_batch(self, batch_id: int) -> bool:
        return self._committed_attempt(self.batch_folder_name(batch_id)) is not None

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Writes ``df`` as batch ``batch_id`` unless that batch is committed.

        Returns whether anything was written.
        """
        if self.has_batch(batch_id):
            return False
        attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by:
            # One task per partition value: each folder gets one file rather
            # than one from every task.
            df = df.repartition(*self.partition_by)
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{self.batch_folder_name(batch_id)}/{attempt}")
        return True

    def read_batch(self, batch_id: int, schema: str) -> DataFrame:
        """The rows of one committed batch, from its folder alone."""
        return self.spark.read.schema(schema).parquet(self._committed_attempt(self.batch_folder_name(batch_id)))

    def read(self, schema: str | None = None, before: int | None = None) -> DataFrame:
        """Union of committed batches, with their id in column ``batch``.

        ``before`` limits the union to batches with a smaller id.  With no
        committed batch an empty frame of ``schema`` (plus ``batch``) is
        returned.
        """
        paths = self.committed_paths()
        ids = sorted(b for b in paths if before is None or b < before)
        extra = "".join(f", {name} {type_name}" for name, type_name in self.partition_by.items())
        if not ids:
            if schema is None:
                raise FileNotFoundError(f"no committed batch under {self.root}")
            return self.spark.createDataFrame([], f"{schema}{extra}, batch bigint")
        reader = self.spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(f"{schema}{extra}, batch bigint, attempt string")
        return reader.parquet(*[paths[b] for b in ids]).drop("attempt")
