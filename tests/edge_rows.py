"""Small hand-checkable flights: boundaries at 0, 20 and 40 minutes, ties, an early (negative) delay,
a fractional schedule time, a 20-minute hop and a zero duration. Values are made up for the tests."""

from __future__ import annotations

from contrail.schema import FLIGHT_SCHEMA, PLAIN_HEADER

EDGE_CSV_LINES = [
    PLAIN_HEADER,
    "1,3,AA,N1,1,1,ATL,2,DFW,900,900,0,1100,1100,0,120,600",
    "1,3,AA,N1,2,2,DFW,1,ATL,1200,1220,20,1300,1321,21,60,500",
    "2,4,WN,N2,3,1,ATL,3,LAX,800.9,821,21,1200,1210,10,240,2000",
    PLAIN_HEADER,
    "2,4,WN,N2,4,3,LAX,1,ATL,1400,1440,40,1800,1845,45,240,1600",
    "31,7,DL,N3,5,1,ATL,2,DFW,1700,1741,41,1900,1950,50,120,700",
    "6,1,DL,N4,6,2,DFW,3,LAX,600,600,0,620,620,0,20,60",
    "6,1,AA,N4,7,3,LAX,2,DFW,700,655,-5,700,655,-5,0,60",
]


def _typed(line: str) -> tuple:
    out = []
    for text, field in zip(line.split(","), FLIGHT_SCHEMA.fields):
        t = field.dataType.typeName()
        out.append(int(text) if t == "integer" else float(text) if t == "double" else text)
    return tuple(out)


EDGE_ROWS = [_typed(line) for line in EDGE_CSV_LINES if line != PLAIN_HEADER]


def edge_flights(spark):
    return spark.createDataFrame(EDGE_ROWS, FLIGHT_SCHEMA)


def separable_flights(spark, n=400):
    """Made-up flights whose long delays follow one rule: departures from 15:00 are 60 minutes late."""
    rows = []
    for i in range(n):
        dep = 600 + (i * 37) % 1400
        delay = 60.0 if dep >= 1500 else 5.0
        rows.append((str(1 + i % 28), str(1 + i % 7), ["AA", "DL"][i % 2], f"N{i % 9}", i, "1", ["ATL", "DFW", "LAX"][i % 3],
                     "2", ["DFW", "ATL"][i % 2], float(dep), float(dep), delay, float(dep + 100), 0.0, 0.0, 100.0, 500))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)
