"""Streaming jobs over a folder of files written in arrival order; their
final results must equal the batch jobs over the same rows."""

import glob
import os
import shutil

from pyspark.sql import functions as F
from formlake import schemas
from formlake.operators import quality

# Made-up responses: three ingest days, a late row, a re-export and a bad row.
ROWS = [
    ("A", "2025-03-01T09:55:00Z", "2025-03-01T10:00:00Z", "2025-03-02 00:00:01",
     "{'referer': 'https://f.example/to/F1?utm_source=g'}", '[{"field": {"ref": "r1"}, "text": "x"}]'),
    ("B", "2025-03-01T10:55:00Z", "2025-03-01T11:00:00Z", "2025-03-02 00:00:02", None, "[]"),
    ("A", "2025-03-01T09:55:00Z", "2025-03-01T10:00:00Z", "2025-03-03 00:00:01",
     "{'referer': 'https://f.example/to/F1?utm_source=g'}", '[{"field": {"ref": "r1"}, "text": "y"}]'),
    ("C", "2025-03-02T23:55:00Z", "2025-03-05T12:00:00Z", "2025-03-06 00:00:03",
     '{"referer": "https://f.example/to/F1"}', '[{"field": {"ref": "r2"}, "number": 5}]'),
    ("D", "bad", "2025-02-20T12:00:00Z", "2025-03-06 00:00:04", "{'referer': None}", "[{"),
]


def stage(spark, folder):
    """Write the rows one ingest day per file, in day order."""
    source = os.path.join(folder, "source")
    os.makedirs(source)
    df = spark.createDataFrame(ROWS, schemas.BRONZE_RESPONSES)
    for i, day in enumerate(["2025-03-02", "2025-03-03", "2025-03-06"]):
        tmp = os.path.join(folder, "tmp", str(i))
        df.where(F.col("ingested_at").startswith(day)).coalesce(1).write.parquet(tmp)
        for f in glob.glob(os.path.join(tmp, "part-*")):
            shutil.move(f, os.path.join(source, f"{i:03d}.parquet"))
    return source, df


def test_quarantine_parses_each_text_once(spark, scratch, capsys):
    _, df = stage(spark, scratch)
    quality.quarantine_bad_responses(df).explain()
    plan = capsys.readouterr().out
    # No filter repeats the checks; answers are parsed as they are and with doubled quotes collapsed.
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
