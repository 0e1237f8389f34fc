"""Plain-SQL statements of the target loader and the actual-versus-target report.

Workbooks are accepted in ascending name order by a recursive statement that
carries the month keys stored so far.
"""

from tillroll.operators.star_sql import STAR_CTES

RECURSIVE_STAR_CTES = STAR_CTES.replace("WITH ", "WITH RECURSIVE ", 1)

TARGET_CTES = """
, sheet AS (
  SELECT * FROM revenue_targets
  WHERE NOT (Year IS NULL AND MonthNo IS NULL AND Month IS NULL AND TargetRevenue IS NULL)
),
books AS (
  SELECT workbook, row_number() OVER (ORDER BY workbook) AS i,
         bool_or(Year IS NULL OR MonthNo IS NULL) AS has_null,
         count(*) <> count(DISTINCT (Year, MonthNo)) AS has_repeat,
         list(Year * 100 + MonthNo) AS keys
  FROM sheet GROUP BY workbook
),
loaded (i, stored, accepted) AS (
  SELECT 0, CAST([] AS INTEGER[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT b.i,
         CASE WHEN NOT b.has_null AND NOT b.has_repeat AND NOT list_has_any(l.stored, b.keys)
              THEN list_concat(l.stored, b.keys) ELSE l.stored END,
         CASE WHEN NOT b.has_null AND NOT b.has_repeat AND NOT list_has_any(l.stored, b.keys)
              THEN list_append(l.accepted, b.workbook) ELSE l.accepted END
  FROM loaded l JOIN books b ON b.i = l.i + 1
),
accepted AS (SELECT unnest(accepted) AS workbook FROM loaded WHERE i = (SELECT max(i) FROM loaded)),
targets AS (
  SELECT CAST(Year AS INTEGER) AS Year, CAST(MonthNo AS INTEGER) AS MonthNo, Month,
         CAST(TargetRevenue AS DECIMAL(18,2)) AS TargetRevenue
  FROM sheet WHERE workbook IN (SELECT workbook FROM accepted)
)
"""

LOAD_REVENUE_TARGETS_SQL = RECURSIVE_STAR_CTES + TARGET_CTES + "SELECT * FROM targets"

REVENUE_VS_TARGET_SQL = RECURSIVE_STAR_CTES + TARGET_CTES + """
, monthly AS (
  SELECT d.year_month_col, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales
  FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year_month_col
),
t AS (SELECT printf('%04d-%02d', Year, MonthNo) AS year_month_col, TargetRevenue AS target FROM targets)
SELECT coalesce(m.year_month_col, t.year_month_col) AS year_month_col,
       CAST(coalesce(m.total_sales, 0) AS DECIMAL(22,2)) AS actual_sales,
       CAST(t.target AS DECIMAL(18,2)) AS target,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0
            THEN CAST(coalesce(m.total_sales, 0) AS DOUBLE) / CAST(t.target AS DOUBLE) END AS attainment
FROM monthly m FULL OUTER JOIN t ON m.year_month_col = t.year_month_col
"""
