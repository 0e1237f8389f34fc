"""Versioned result store: only committed runs are visible, and a commit's tables are read together."""

from __future__ import annotations

import os

from tillroll.sources.store import TableStore, new_run_id


def test_uncommitted_run_is_invisible(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store-visibility"))
    first = store.write({"a": spark.range(3), "b": spark.range(30)})
    pending = new_run_id()
    store.stage("a", spark.range(5), pending)
    assert store.read("a").count() == 3
    assert store.latest_run("a") == first
    store.commit(pending, ["a"])
    assert store.read("a").count() == 5
    assert store.read("b").count() == 30


def test_tables_of_one_commit_come_from_the_same_run(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store-together"))
    store.write({"segments": spark.range(1), "invalid": spark.range(2)})
    second = store.write({"segments": spark.range(10), "invalid": spark.range(20)})
    assert store.latest_run("segments") == store.latest_run("invalid") == second
    assert store.read_all("segments").count() == 11
