"""Intermediate tables of a job: written once to the shared work folder, read back, and removed when used up."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import run_folder


class Stored:
    """A table written to a new folder of this run. ``drop`` removes that folder once nothing reads it."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self.spark: SparkSession = df.sparkSession
        self.path = run_folder(self.spark, name)
        df.write.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def group_count(documents: DataFrame, text: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` of text the column holds, at least one."""
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, ceil(total / group_bytes))
