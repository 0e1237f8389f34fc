"""CSV exports whose records span lines, read by several tasks a file."""

from __future__ import annotations

import csv
import os
import random
import uuid

import pytest

from tillroll.sources import csv_files
from tillroll.sources.tables import RAW_LINE_COLUMNS


@pytest.fixture
def small_blocks(spark):
    """Files split every few hundred bytes."""
    sizes = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def export(path: str, rows: list[tuple], end: str) -> None:
    with open(path, "w", encoding="latin-1", newline="") as out:
        out.write(",".join(RAW_LINE_COLUMNS) + end)
        writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end)
        writer.writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_span_lines_and_blocks(spark, scratch_dir, small_blocks, end):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    made = random.Random(5)
    # Made-up descriptions with quotes, commas and line breaks; one is longer than several blocks.
    parts = ["cup", '"', "\n", "\r\n", ",", "£", " ", "\n\n", '""', "\\"]
    rows = [(str(k), *["".join(made.choices(parts, k=made.randint(0, 9))) for _ in range(7)]) for k in range(150)]
    rows[70] = ("70", "a\nb" * 600, *["x"] * 6)
    os.makedirs(folder)
    export(f"{folder}/a.csv", rows[:100], end)
    export(f"{folder}/b.csv", rows[100:], end)
    export(f"{folder}/none.csv", [], end)
    lines = spark.read.text(f"{folder}/a.csv")
    assert lines.rdd.getNumPartitions() > 10
    assert sorted(map(tuple, csv_files.read_raw_csv(spark, folder).collect())) == sorted(rows)


@pytest.mark.parametrize("line", ['1,a,5" plate,1,d,1,1,F\n2,b,6" plate,1,d,1,1,F\n', '"1","a\n'])
def test_stray_quotes_stop_the_load(spark, scratch_dir, line):
    path = f"{scratch_dir}/{uuid.uuid4().hex}.csv"
    with open(path, "w", encoding="latin-1") as out:
        out.write(",".join(RAW_LINE_COLUMNS) + "\n" + line)
    with pytest.raises(Exception, match="a quote"):
        csv_files.read_raw_csv(spark, path).collect()


def test_lines_stay_where_they_are_read(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}.csv"
    export(path, [(str(k), *["x"] * 7) for k in range(20)], "\n")
    assert "Exchange" not in csv_files._lines(spark, path)._jdf.queryExecution().executedPlan().toString()
    plan = csv_files.records(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line" not in plan and "SortMergeJoin" not in plan
