"""Tables in shared storage, and objects for all tasks."""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cobuy.sources.store import new_run_dir

WRITE_SETTINGS = {
    # The written files take the place of the shuffle files behind them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Long texts go to Python a few megabytes at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    Later steps then start from files that every executor can reach, instead
    of recomputing ``df`` or depending on the executors that made it.
    """
    return _write(df, new_run_dir(df.sparkSession, label))


def _write(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in WRITE_SETTINGS}
    for key, value in WRITE_SETTINGS.items():
        conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables that a job needs only on the way, each in a new folder.

    A job drops those that no later step reads, so the disk never holds more
    than a few steps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """As ``written``; the table can be dropped by its name."""
        self.folders[name] = new_run_dir(self.spark, name)
        return _write(df, self.folders[name])

    def drop(self, *names: str) -> None:
        for name in names:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


class Shared:
    """A small object sent to every executor once, class included."""

    def __init__(self, spark: SparkSession, value):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(self):
        return pickle.loads(self.packed.value)
