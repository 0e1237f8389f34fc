"""Revenue targets: validated all-or-nothing appends and actual-versus-target reporting."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import TableStore, new_run_id

TARGET_TABLE = "revenue_targets"
REFUSED_TABLE = "refused_workbooks"
TYPES = {"Year": "int", "MonthNo": "int", "Region": "string", "Month": "string", "TargetRevenue": "decimal(18,2)"}
MONTH_KEY = ["Year", "MonthNo"]
REGION_KEY = ["Year", "MonthNo", "Region"]


def target_schema(key: list[str]) -> str:
    return ", ".join(f"{c} {TYPES[c]}" for c in [*key, "Month", "TargetRevenue"])


TARGET_SCHEMA = target_schema(MONTH_KEY)


@dataclass
class AppendReport:
    accepted: list[str] = field(default_factory=list)
    refused: dict[str, str] = field(default_factory=dict)


def typed_targets(rows: DataFrame, key: list[str] = MONTH_KEY) -> DataFrame:
    """Sheet rows without the blank ones, typed as stored: target rounded half away from zero to cents."""
    columns = [*key, "Month", "TargetRevenue"]
    return rows.dropna("all", subset=columns).select(*[F.col(c).cast(TYPES[c]).alias(c) for c in columns])


def key_problem(batch: DataFrame, stored: DataFrame, key: list[str] = MONTH_KEY) -> str | None:
    """Why ``batch`` may not be appended to ``stored``, or None when its keys are sound."""
    names = ", ".join(key)
    if not batch.filter(" or ".join(f"{c} is null" for c in key)).isEmpty():
        return f"a row lacks one of {names}"
    if not batch.groupBy(*key).count().filter("count > 1").isEmpty():
        return f"a key ({names}) repeats inside the workbook"
    if not batch.join(stored, key, "left_semi").isEmpty():
        return f"a key ({names}) is already stored"
    return None


def stored_targets(store: TableStore, key: list[str] = MONTH_KEY) -> DataFrame:
    """All targets appended so far."""
    return store.read_all(TARGET_TABLE, target_schema(key))


def append_revenue_targets(store: TableStore, batch: DataFrame, key: list[str] = MONTH_KEY) -> str | None:
    """Append one workbook's typed rows if its keys are sound; returns the refusal reason or None."""
    problem = key_problem(batch, stored_targets(store, key), key)
    if problem is None:
        store.write({TARGET_TABLE: batch}, new_run_id())
    return problem


def load_revenue_targets(
    store: TableStore, sheet_rows: DataFrame, key: list[str] = MONTH_KEY
) -> tuple[DataFrame, AppendReport]:
    """Append workbooks one by one in ascending name, refusing any whose keys are unsound.

    The workbooks are a handful of small files, read in name order; each
    accepted workbook is one commit of the store, so a refusal writes nothing.
    The refused ones are stored with the reason.
    """
    report = AppendReport()
    names = [r["workbook"] for r in sheet_rows.select("workbook").distinct().orderBy("workbook").collect()]
    for name in names:
        batch = typed_targets(sheet_rows.filter(F.col("workbook") == name), key)
        problem = append_revenue_targets(store, batch, key)
        if problem is None:
            report.accepted.append(name)
        else:
            report.refused[name] = problem
    refused = sheet_rows.sparkSession.createDataFrame(list(report.refused.items()), "workbook string, reason string")
    store.write({REFUSED_TABLE: refused})
    return stored_targets(store, key), report


def revenue_vs_target(monthly_sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Actual monthly sales beside the stored target and the attainment ratio, for months in either."""
    t = targets.select(
        F.format_string("%04d-%02d", F.col("Year"), F.col("MonthNo")).alias("year_month_col"),
        F.col("TargetRevenue").alias("target"),
    )
    joined = monthly_sales.select("year_month_col", "total_sales").join(t, "year_month_col", "full")
    actual = F.coalesce(F.col("total_sales"), F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "year_month_col",
        actual.alias("actual_sales"),
        F.col("target").cast("decimal(18,2)").alias("target"),
        F.when(F.col("target").isNotNull() & (F.col("target") != 0), actual.cast("double") / F.col("target").cast("double")).alias(
            "attainment"
        ),
    )


def regional_revenue_vs_target(regional_sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly sales per sales region beside the region's target; sales without a region never have one."""
    sales = regional_sales.select(
        "Region",
        F.substring("year_month_col", 1, 4).cast("int").alias("Year"),
        F.substring("year_month_col", 6, 2).cast("int").alias("MonthNo"),
        "total_sales",
    )
    actual = F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)")
    target = F.col("TargetRevenue")
    return sales.join(targets.drop("Month"), ["Region", "Year", "MonthNo"], "full").select(
        "Region",
        "Year",
        "MonthNo",
        actual.alias("actual_sales"),
        target.alias("target"),
        F.when(target != 0, actual.cast("double") / target.cast("double")).alias("attainment"),
    )
