"""Landed CSV text: reading raw files as numbered lines, and dropping their header lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import run_folder


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text files as ``source_file, line_no, value`` rows, with line numbers from 1 per file.

    Files are read in splits by the text source, so a large file is read by many tasks. Each line gets
    its split's start offset and a row id that counts up within the task. How files are split depends on
    the executors present, so the lines are written to a new run folder with both values, once, and
    everything after reads that table. The line number is the count of lines in earlier splits of the
    same file plus the line's place in its own split. Only the small per-split table is windowed, never
    the lines of a whole file. A line whose split is missing from that table fails the job.
    """
    folder = run_folder(spark, "landed_lines")
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    raw.write.parquet(folder)
    lines = spark.read.schema(raw.schema).parquet(folder)
    blocks = lines.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)))
    line_no = F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + F.lit(1)
    missing = F.raise_error(F.concat(F.lit("no split for a line of "), "source_file")).cast("long")
    return lines.join(blocks, ["source_file", "block_start"], "left").select(
        "source_file", F.when(line_no.isNotNull(), line_no).otherwise(missing).alias("line_no"), "value"
    )


def first_line(lines: DataFrame) -> str | None:
    """The value at line 1 of the first source file in code-point order, or None for no lines.

    Two small reads: the first file name from the file-name and line-number columns only, then that
    file's line 1, whose literal filters reach the Parquet reader and skip row groups of other files.
    The text column is read for the one row only, not for the whole input.
    """
    first_file = lines.filter(F.col("line_no") == 1).agg(F.min("source_file")).first()[0]
    if first_file is None:
        return None
    row = lines.filter((F.col("source_file") == first_file) & (F.col("line_no") == 1)).select("value").first()
    return row[0] if row else None


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line exactly equal to the first line of the first file, wherever it occurs.

    The header is found first (two small reads, one string to the driver); the lines are then filtered
    against it as a literal in a single pass.
    """
    header = first_line(lines)
    kept = lines if header is None else lines.filter(~F.col("value").eqNullSafe(F.lit(header)))
    return kept.select("source_file", "line_no", "value")
