"""Schemas shared by every job: the 17-field flight record, landed CSV lines and report rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 positional fields of a landed flight CSV line, in file order, with their Spark types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("dofM", T.StringType()),
    ("dofW", T.StringType()),
    ("carrier", T.StringType()),
    ("tailnum", T.StringType()),
    ("flnum", T.IntegerType()),
    ("org_id", T.StringType()),
    ("origin", T.StringType()),
    ("dest_id", T.StringType()),
    ("dest", T.StringType()),
    ("crsdeptime", T.DoubleType()),
    ("deptime", T.DoubleType()),
    ("depdelaymins", T.DoubleType()),
    ("crsarrtime", T.DoubleType()),
    ("arrtime", T.DoubleType()),
    ("arrdelay", T.DoubleType()),
    ("crselapsedtime", T.DoubleType()),
    ("dist", T.IntegerType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# The plain header line of a landed flight CSV file: the 17 field names joined by commas.
PLAIN_HEADER = ",".join(FLIGHT_COLUMNS)

# Delivered flight rows carry the flight date and the time the row landed.
FLIGHT_LEGS_SCHEMA = T.StructType(
    list(FLIGHT_SCHEMA.fields)
    + [
        T.StructField("fl_date", T.DateType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Requests to score a future flight: schedule columns only, no actual times or delays.
SCHEDULED_FLIGHTS_SCHEMA = T.StructType(
    [T.StructField("sched_id", T.LongType(), True)]
    + [
        T.StructField(n, t, True)
        for n, t in FLIGHT_FIELDS
        if n not in ("deptime", "depdelaymins", "arrtime", "arrdelay")
    ]
    + [
        T.StructField("fl_date", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

# One row per line of a landed CSV file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# One row per reported value.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

REPORT_COLUMNS: list[str] = [f.name for f in REPORT_SCHEMA.fields]
