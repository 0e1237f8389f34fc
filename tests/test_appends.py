"""Growing the stored star schema by weekly files, and the log of what they change, on small made-up lines."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest

from tillroll.operators import reports
from tillroll.plans import catalog, changes
from tillroll.plans.star import Star
from tillroll.sources import feed, tables

TEXT = ", ".join(f"{c} string" for c in tables.RAW_LINE_COLUMNS)
FILES = "file_name string, line_no int, landed_at timestamp_ntz, record binary"


def random_line(r: random.Random, months=(1, 2)) -> list[str | None]:
    number = r.choice([None, *(str(n) for n in range(1, 18)), r.choice(["C", "c"]) + str(r.randint(1, 17))])
    code = r.choice(["10001", "10002", "10003b", "POST", None])
    day = f"{r.choice(months)}/{r.randint(1, 3)}/2024 9:00"
    return [number, code, r.choice(["cup", "mug"]), r.choice("1233") if r.random() < 0.9 else "-1", day, "1.50", r.choice(["1", "2", ""]), r.choice(["France", "Norway", "france"])]


def delivery(name: str, landed: dt.datetime, rows: list[list[str | None]]):
    texts = ["header", *(",".join("\\N" if f is None else f for f in row) for row in rows)]
    return [(name, k + 1, landed, text.encode("latin-1")) for k, text in enumerate(texts)]


def weeks(seed: int) -> list[list[tuple]]:
    """Deliveries by landing day: new invoices, cancellations of older ones, repeated keys, a repeated delivery, a broken line."""
    r = random.Random(seed)
    days = [dt.datetime(2024, 3, d, 8) for d in (1, 8, 15)]
    out = [delivery(f"week{k}.csv", day, [random_line(r, (2, 3)) for _ in range(14)]) for k, day in enumerate(days)]
    out[1] += delivery("week0.csv", days[1], [random_line(r) for _ in range(20)])
    out[2].append(("week2.csv", 99, days[2], b"broken,line"))
    return out


@pytest.fixture
def folder(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    r = random.Random(11)
    spark.createDataFrame([random_line(r) for _ in range(60)], TEXT).write.parquet(f"{path}/invoice_lines.parquet")
    spark.createDataFrame([("FRANCE", "Europe")], "country_key string, Region string").write.parquet(f"{path}/country_regions.parquet")
    return path


def land(spark, folder, rows):
    spark.createDataFrame(rows, FILES).coalesce(1).write.mode("append").parquet(f"{folder}/invoice_files.parquet")


def counted(df) -> Counter:
    return Counter({tuple(r)[:-1]: r[-1] for r in df.collect()})


def test_log_equals_rebuilding_after_every_day(spark, folder):
    by_day = weeks(3)
    states = []
    for k in range(len(by_day) + 1):
        rows = [x for day in by_day[:k] for x in day]
        landed = feed.land(spark.createDataFrame(rows, FILES)).select(*tables.RAW_LINE_COLUMNS)
        states.append(counted(changes.sale_lines(Star(tables.invoice_lines(spark, folder).unionByName(landed)).clean)))
    expected = Counter()
    for day, before, after in zip(by_day, states, states[1:]):
        for line in before.keys() | after.keys():
            if after[line] != before[line]:
                expected[(day[0][2].date(), *line)] = after[line] - before[line]
    assert min(expected.values()) < 0 < max(expected.values())

    # The first two days land together, the third one later.
    land(spark, folder, by_day[0] + by_day[1])
    catalog.warehouse_change_log(spark, folder)
    land(spark, folder, by_day[2])
    log = counted(catalog.warehouse_change_log(spark, folder))
    assert log == expected
    history = Star.from_folder(spark, folder)
    assert counted(changes.current_sales(history)) == states[-1]
    assert changes.log_new_files(history, tables.invoice_files(spark, folder)) == 0
    assert history.store.read_appended(changes.LOG_QUARANTINE, history.source).count() == 1


def test_reports_include_appended_sales(spark, folder):
    by_day = weeks(5)
    land(spark, folder, by_day[0] + by_day[1])
    history = dict(map(tuple, catalog.sales_by_month(spark, folder).collect()))
    old = {tuple(r) for r in catalog.build_fact_sales(spark, folder).collect()}
    added = {tuple(r) for r in catalog.incremental_fact_append(spark, folder).collect()}
    assert added and not added & old
    land(spark, folder, by_day[2])
    activity = catalog.weekly_append(spark, folder).collect()
    added = {tuple(r) for r in catalog.incremental_fact_append(spark, folder).collect()}

    spark.conf.set("spark.tillroll.appended", "true")
    try:
        grown = dict(map(tuple, catalog.sales_by_month(spark, folder).collect()))
        by_product = {r[0]: r[-1] for r in catalog.sales_by_product(spark, folder).collect()}
        star = Star.from_folder(spark, folder)
        from_lines = {r[0]: r[-1] for r in reports.sales_by_product(star.fact_lines, star.dim_product).collect()}
        fact = {tuple(r) for r in catalog.build_fact_sales(spark, folder).collect()}
        orphans = catalog.star_orphan_checks(spark, folder).first()
        assert catalog.rfm_metrics(spark, folder).count() >= 1
    finally:
        spark.conf.unset("spark.tillroll.appended")
    assert fact == old | added and len({row[0] for row in fact}) == len(fact)
    assert by_product == from_lines and sum(by_product.values()) == sum(grown.values())
    assert tuple(orphans) == (0, 0, 0)
    assert sum(grown.values()) == sum(history.values()) + sum(row[-1] for row in added)
    assert grown == {r.year_month_col: r.total_sales for r in activity}
    assert dict(map(tuple, catalog.sales_by_month(spark, folder).collect())) == history
