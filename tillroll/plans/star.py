"""The warehouse layers of one set of raw invoice lines, each stored once and shared by every mart.

A layer is built when it is first asked for, written to the table store and read back
from there, under the version of the raw lines it comes from.  Later jobs over the same
lines read the stored table; changed lines have another version and are built afresh.

The weekly files' members, days and sales can be appended to the stored star schema (see
``incremental.append_new_files``).  With the session setting ``spark.tillroll.appended``
at ``true`` every mart reads the appended rows as part of the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, reports, warehouse
from tillroll.plans.jobs import default_store
from tillroll.session import materialize
from tillroll.sources import tables
from tillroll.sources.store import TableStore, new_run_id


class Star:
    """Staging, clean layer and star schema over one raw invoice-line DataFrame.

    Without a store the layers are checkpointed for this object alone.
    """

    def __init__(
        self, raw: DataFrame, keep: str = "none", store: TableStore | None = None, source: str = "", appended: bool = False
    ):
        if appended and (store is None or keep != "none"):
            raise ValueError("only the stored star schema of the default cleaning grows by appends")
        self.appended = appended
        self.raw = raw
        self.keep = keep
        self.store = store
        self.source = source

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, keep: str = "none", appended: bool | None = None) -> Star:
        """The layers of a folder's invoice lines; ``appended`` defaults to the session's setting."""
        source = tables.version(spark, folder, "invoice_lines")
        if appended is None:
            appended = keep == "none" and spark.conf.get("spark.tillroll.appended", "false").lower() == "true"
        return cls(tables.invoice_lines(spark, folder), keep, default_store(spark, folder), source, appended)

    @cached_property
    def appends(self) -> str:
        """Mark of the rows appended so far; results made with them are stored under it."""
        last = self.store.appended_runs("fact_sales", self.source)[-1:] if self.appended else []
        return f".{last[0].rsplit('-', 1)[1]}" if last else ""

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Result ``name`` of these raw lines, built and stored if it is not there yet."""
        return self._stored(name, build, self.source + self.appends)

    def _stored(self, name: str, build: Callable[[], DataFrame], source: str) -> DataFrame:
        if self.store is None:
            return materialize(build())
        if self.store.latest_run(name, source) is None:
            self.store.write({name: build()}, new_run_id(source))
        return self.store.read(name, source)

    def _after_cleaning(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._stored(name if self.keep == "none" else f"{name}_keep_{self.keep}", build, self.source)

    def _star_table(self, name: str, build: Callable[[Star], DataFrame]) -> DataFrame:
        """A table of the star schema; its first rows never depend on appended ones."""
        if not self.appended:
            return self._after_cleaning(name, lambda: build(self))
        getattr(self.history, {"fact_sales": "fact", "daily_product_sales": "daily_sales"}.get(name, name))
        return self.store.read_current(name, self.source)

    @cached_property
    def history(self) -> Star:
        """The same layers without appended rows."""
        return Star(self.raw, self.keep, self.store, self.source) if self.appended else self

    @cached_property
    def staged(self) -> DataFrame:
        return self._stored("staging_data", lambda: cleaning.stage(self.raw), self.source)

    @cached_property
    def clean(self) -> DataFrame:
        return self._after_cleaning("clean_data", lambda: cleaning.clean(self.staged, keep=self.keep))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._star_table("dim_customer", lambda s: warehouse.dim_customer(s.clean))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._star_table("dim_product", lambda s: warehouse.dim_product(s.clean))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._star_table("dim_date", lambda s: warehouse.dim_date(s.clean))

    @cached_property
    def fact(self) -> DataFrame:
        # Rows lie in the order of their invoice numbers, which follow the dates, and are not sorted again.
        return self._star_table("fact_sales", lambda s: warehouse.fact_sales(s.clean, s.dim_customer, s.dim_product))

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Sums of the fact per product and day; each append adds its own."""
        return self._star_table("daily_product_sales", lambda s: reports.daily_product_sales(s.fact))

    @property
    def fact_lines(self) -> DataFrame:
        """Fact rows without ``sales_key``, for marts that never read it."""
        return self.fact.drop("sales_key")
