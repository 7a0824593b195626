"""The report sink: an append-only table of report rows, one folder per report and run.

Each run's rows are computed in full and written by one Spark job into the run's own
``report=<name>/run_id=<id>`` folder, which readers of the table see as partition columns. The commit
protocol publishes a job's files only when every task succeeded, so a failed run appends nothing and
earlier runs stay. Because every run stages its files under its own folder, runs appending at the same
time never share a staging directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import REPORT_COLUMNS, REPORT_SCHEMA


# Report table formats: Parquet, or CSV text with a header line for readers outside Spark. In CSV a
# missing value is written as \N, so that it stays distinct from empty text (the key of one-row results).
REPORT_FORMATS = ("parquet", "csv")
CSV_NULL = "\\N"
STORED_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("written_at", T.TimestampType(), True)])


def _reader(spark: SparkSession, fmt: str):
    if fmt == "csv":
        return spark.read.schema(STORED_SCHEMA).option("header", "true").option("nullValue", CSV_NULL).format("csv")
    return spark.read.format("parquet")


def append_report(rows: DataFrame, report_path: str, report: str, run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Append ``rows`` (section, position, key, value) under ``report``; returns this run's rows as stored.

    A report has a bounded number of rows (one per reported value), so the run is written as one file.
    """
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"report format must be one of {REPORT_FORMATS}")
    run_id = run_id or uuid.uuid4().hex
    run_path = os.path.join(report_path, f"report={report}", f"run_id={run_id}")
    (
        rows.select(*REPORT_COLUMNS)
        .withColumn("written_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("nullValue", CSV_NULL)
        .format(fmt)
        .save(run_path)
    )
    return _reader(rows.sparkSession, fmt).load(run_path).select(*REPORT_COLUMNS)


def read_report(spark: SparkSession, report_path: str, report: str, run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of one report, all runs or one run; the partition filters prune to the run's folder."""
    df = _reader(spark, fmt).option("basePath", report_path).load(report_path).filter(F.col("report") == report)
    if run_id is not None:
        df = df.filter(F.col("run_id") == run_id)
    return df.select(*REPORT_COLUMNS)
