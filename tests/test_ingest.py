"""Ingest of landed lines: outcomes per rule, header handling, file round trips and strict mode."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from contrail.schema import LINE_SCHEMA, PLAIN_HEADER
from contrail.sources import landed

GOOD = "1,3,AA,N1,1,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600"

# Each line is made up for the test; the comment after it names the outcome it must get.
CASES = [
    (PLAIN_HEADER, "header"),
    ("﻿" + PLAIN_HEADER, "bad_number"),  # byte-order mark: an ordinary line
    (PLAIN_HEADER.upper(), "bad_number"),
    ("", "blank"),
    ("   ", "too_few_fields"),
    ("16,1,HK,N5231QN", "too_few_fields"),
    ("x" * 9000, "too_few_fields"),
    (GOOD, "accepted"),
    (GOOD + ",extra,fields", "accepted"),
    ("1,3,AA,,1,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600", "accepted"),  # empty tailnum kept as ''
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,,,1100,,,120,600", "bad_number"),  # cancelled: empty numbers
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,NA,1100,1100,0,120,600", "bad_number"),
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600.0", "bad_number"),  # int written as 600.0
    ("1,3,AA,N1,12.5,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600", "bad_number"),
    ("1,3,AA,N1,99999999999,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600", "bad_number"),  # beyond 32 bits
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600\r", "bad_number"),
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,+5,1100,1100,0,120,600", "bad_number"),
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,1e3,1100,1100,0,120,600", "bad_number"),
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,.5,1100,1100,0,120,600", "bad_number"),
    ("1,3,AA,N1,1,1,ATL,2,DFW,900,900,5.,1100,1100,0,120,600", "bad_number"),
    ("1,3,AA,N1,１,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600", "bad_number"),  # full-width digit
    ("1,3,AA,N1,-7,1,ATL,2,DFW,-900.25,900,-5,1100,1100,-3.5,120,-600", "accepted"),
]


@pytest.fixture(scope="module")
def case_lines(spark):
    rows = [("cases.csv", i + 1, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_drop_header_uses_first_line_of_first_file(spark):
    rows = [
        ("b.csv", 1, "other header"),
        ("a.csv", 1, "H"),
        ("a.csv", 2, "x"),
        ("a.csv", 3, "H"),
        ("b.csv", 2, "H "),
        ("b.csv", 3, "H"),
        ("b.csv", 4, ""),
    ]
    kept = landed.drop_header_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    assert sorted((r.source_file, r.line_no) for r in kept.collect()) == [("a.csv", 2), ("b.csv", 1), ("b.csv", 2), ("b.csv", 4)]


def test_line_numbers_survive_split_files(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    n = 20000
    for name in ("f1.csv", "f2.csv"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(1, n + 1)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = landed.read_landed_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        bad = lines.filter(
            F.col("value") != F.concat(F.regexp_extract("source_file", r"([^/]+)$", 1), F.lit("-"), F.col("line_no").cast("string"))
        )
        assert bad.count() == 0
        assert lines.count() == 2 * n
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_compressed_files_are_numbered_per_file(spark, scratch):
    import gzip

    folder = os.path.join(scratch, "gz")
    os.makedirs(folder)
    for name, n in (("a.csv.gz", 3000), ("b.csv.gz", 10)):
        with gzip.open(os.path.join(folder, name), "wt") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(1, n + 1)) + "\n")
    lines = landed.read_landed_files(spark, folder)
    assert lines.count() == 3010
    assert lines.filter(
        F.col("value") != F.concat(F.regexp_extract("source_file", r"([^/]+)$", 1), F.lit("-"), F.col("line_no").cast("string"))
    ).count() == 0


def test_drop_header_on_empty_input(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    assert landed.drop_header_lines(empty).count() == 0
    assert landed.first_line(empty) is None


def test_lines_survive_a_change_of_the_cluster_between_reading_and_use(spark, scratch):
    folder = os.path.join(scratch, "changing")
    os.makedirs(folder)
    n = 400_000
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write("\n".join(f"line {i}" for i in range(1, n + 1)) + "\n")
    old = {k: spark.conf.get(k, None) for k in ("spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
        lines = landed.read_landed_files(spark, folder)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "10")
        right = lines.filter(F.col("value") == F.concat(F.lit("line "), F.col("line_no").cast("string")))
        assert (lines.count(), right.count()) == (n, n)
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
