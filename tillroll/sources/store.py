"""Versioned result tables under one root folder, committed together.

Parquet files cannot be updated in place, and overwriting a table that is
being read fails.  Each run therefore writes its tables into fresh folders
``<root>/<table>/run=<run_id>`` and then commits by writing a marker
``<root>/_commits/<run_id>``.  Readers pick the newest committed run holding
the table, so a stopped run leaves nothing visible, and tables written in one
commit are always read together.  Old runs are kept; nothing is deleted.

A table can also grow: ``append`` commits rows to add to it, and ``read_current`` reads
the table with all rows appended since as one.  ``compact`` writes that union as a whole
table again, so that reads stay at a few runs however many weeks were appended.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_id(source: str = "") -> str:
    """Sortable run id: milliseconds since the epoch, the version of the input, a random suffix."""
    return f"{int(time.time() * 1000):015d}-{source}-{uuid.uuid4().hex[:12]}"


#: Marks of runs that add rows to a table, and of those that hold it whole after appends.
ADDED, WHOLE = ".added", ".whole"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop API, so any cluster file system works)
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(self.root).getFileSystem(conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs().exists(self._path(p)))

    def _list(self, p: str) -> list[str]:
        fs = self._fs()
        path = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    # -- layout
    def table_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def commit_path(self, run_id: str) -> str:
        return f"{self.root}/_commits/{run_id}"

    # -- writing
    def stage(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write one table of an uncommitted run and return it read back (lineage cut)."""
        path = self.table_path(name, run_id)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, run_id: str, names: list[str]) -> None:
        """Make the run's tables visible, all at once."""
        rows = [(n,) for n in names]
        self.spark.createDataFrame(rows, "table string").coalesce(1).write.mode("errorifexists").json(
            self.commit_path(run_id)
        )

    def write(self, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
        run_id = run_id or new_run_id()
        for name, df in tables.items():
            self.stage(name, df, run_id)
        self.commit(run_id, list(tables))
        return run_id

    # -- reading
    def committed_runs(self) -> list[str]:
        runs = self._list(f"{self.root}/_commits")
        return [r for r in runs if self._exists(f"{self.commit_path(r)}/_SUCCESS")]

    def latest_run(self, name: str, source: str | None = None) -> str | None:
        """Newest committed run holding ``name``; with ``source``, of those made from that version of the input."""
        for run in reversed(self.committed_runs()):
            if source is not None and run.split("-")[1] != source:
                continue
            if self._exists(f"{self.table_path(name, run)}/_SUCCESS"):
                return run
        return None

    def has(self, name: str) -> bool:
        return self.latest_run(name) is not None

    def read(self, name: str, source: str | None = None) -> DataFrame:
        run = self.latest_run(name, source)
        if run is None:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        return self.spark.read.parquet(self.table_path(name, run))

    def runs_with(self, name: str) -> list[str]:
        """Committed runs holding ``name``, oldest first."""
        return [r for r in self.committed_runs() if self._exists(f"{self.table_path(name, r)}/_SUCCESS")]

    def read_all(self, name: str, schema: str | None = None) -> DataFrame:
        """Union of ``name`` over every committed run: the table of an append-only job."""
        return self._union(name, self.runs_with(name), schema)

    def _union(self, name: str, runs: list[str], schema: str | None) -> DataFrame:
        paths = [self.table_path(name, r) for r in runs]
        if not paths:
            if schema is None:
                raise KeyError(f"no committed table {name!r} under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    # -- growing tables
    def appended_runs(self, name: str, source: str) -> list[str]:
        """Runs that added rows to ``name`` as made from version ``source`` of the input, oldest first."""
        return [r for r in self.runs_with(name) if r.split("-")[1] == source + ADDED]

    def append(self, tables: dict[str, DataFrame], source: str) -> str:
        """Add rows to several tables in one commit."""
        return self.write(tables, new_run_id(source + ADDED))

    def current_runs(self, name: str, source: str) -> list[str]:
        """The newest whole table and the runs appended to it since."""
        whole = self.latest_run(name, source + WHOLE)
        base = whole or self.latest_run(name, source)
        return [r for r in [base] if r] + [r for r in self.appended_runs(name, source) if whole is None or r > whole]

    def read_current(self, name: str, source: str, schema: str | None = None) -> DataFrame:
        """``name`` with all rows appended to it; without any run an empty table of ``schema``."""
        return self._union(name, self.current_runs(name, source), schema)

    def read_appended(self, name: str, source: str, schema: str | None = None) -> DataFrame:
        """Only the rows that were appended to ``name``."""
        return self._union(name, self.appended_runs(name, source), schema)

    def compact(self, names: list[str], source: str, most_runs: int = 8) -> str | None:
        """Write the tables whole again if any of them lies in more than ``most_runs`` runs; all in one commit."""
        if max((len(self.current_runs(name, source)) for name in names), default=0) <= most_runs:
            return None
        return self.write({name: self.read_current(name, source) for name in names}, new_run_id(source + WHOLE))
