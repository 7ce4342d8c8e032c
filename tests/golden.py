"""A small hand-made lake: two committed files, one uncommitted file, odd rows."""

from __future__ import annotations

import json

# (file, id, timestamp, latitude, longitude, altitude, dangerousity); None is null.
# The rows cross midnight, sit on and just above the 0.9 threshold, reuse an id,
# put one altitude in two files and hold null keys and a null score.
GOLDEN = [
    ("a.json", 1, 1704067199999, 48.85, 2.35, 100.0, 0.95),
    ("a.json", 2, 1704067200000, -33.87, 151.21, 100.0, 0.91),
    ("a.json", 3, 1704067200000, 0.0, 0.0, 100.0, 0.9),
    ("a.json", 4, 1704070800000, -90.0, -180.0, 0.0, 0.9000000000000001),
    ("b.json", 5, 1704070800000, 35.68, 139.69, 100.0, 0.99),
    ("b.json", 1, 1704153600000, 89.99, 179.99, 11999.5, 0.97),
    ("b.json", 7, 1704153600000, 10.0, 20.0, 500.0, 0.1),
    ("b.json", 8, None, None, None, None, 0.93),
    ("b.json", 9, 1704153600000, 10.0, 20.0, 500.0, None),
]
FIELDS = ("id", "timestamp", "latitude", "longitude", "altitude", "dangerousity")
ROOT = "s3a://bucket/lake/"

EXPECTED = {
    "total": [(6,)],
    "day": [("Monday", 3), (None, 1), ("Sunday", 1), ("Tuesday", 1)],
    "hour": [(0, 2), (1, 2), (None, 1), (23, 1)],
    "altitude": [(100.0, "a.json", 2), (None, "b.json", 1), (0.0, "a.json", 1), (100.0, "b.json", 1), (11999.5, "b.json", 1)],
}


def golden_lines() -> list[tuple[str, int, str]]:
    out = []
    counters: dict[str, int] = {}
    for f, *vals in GOLDEN:
        obj = {k: v for k, v in zip(FIELDS, vals) if v is not None}
        counters[f] = counters.get(f, 0) + 1
        out.append((ROOT + f, counters[f], json.dumps(obj)))
    # A blank line, and a file the commit log does not list.
    out.append((ROOT + "b.json", counters["b.json"] + 1, ""))
    out.append((ROOT + "stray.json", 1, json.dumps({"id": 99, "dangerousity": 0.99})))
    return out


def lake_frames(spark):
    lines = spark.createDataFrame(golden_lines(), "path string, line_no int, line string")
    commits = spark.createDataFrame([(ROOT + "a.json", "add"), (ROOT + "b.json", "add")], "path string, action string")
    return lines, commits
