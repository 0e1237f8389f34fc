"""Plain-SQL statements of the warehouse layers and marts.

Each constant is a self-contained query over the landed tables
(``invoice_lines``, ``country_regions``) written in portable SQL.  The tests run
them on an independent engine and compare the DataFrame results with them.
"""

STAGED_SELECT = r"""
  SELECT DISTINCT
    InvoiceNo,
    upper(trim(StockCode, ' ')) AS StockCode,
    CASE WHEN Description IS NULL OR trim(Description, ' ') = '' THEN 'UNKNOWN'
         ELSE upper(trim(Description, ' ')) END AS Description,
    CAST(Quantity AS INTEGER) AS Quantity,
    CAST(strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS InvoiceDate,
    CAST(UnitPrice AS DECIMAL(10,2)) AS UnitPrice,
    CAST(NULLIF(CustomerID, '') AS INTEGER) AS CustomerID,
    upper(trim(Country, ' ')) AS Country
  FROM {source}
"""

CLEAN_CTES_TEMPLATE = r"""
{p}staged AS (""" + STAGED_SELECT.replace("{source}", "{{source}}") + r"""),
{p}cancel_orig AS (
  SELECT DISTINCT substr(InvoiceNo, 2) AS InvoiceNo FROM {p}staged WHERE upper(InvoiceNo) LIKE 'C%'
),
{p}step1 AS (
  SELECT s.* FROM {p}staged s
  WHERE NOT (upper(s.InvoiceNo) LIKE 'C%')
    AND NOT EXISTS (SELECT 1 FROM {p}cancel_orig o WHERE o.InvoiceNo = s.InvoiceNo)
),
{p}step4 AS (
  SELECT * FROM {p}step1
  WHERE NOT coalesce(Quantity <= 0 OR UnitPrice <= 0, false)
    AND CustomerID IS NOT NULL
    AND coalesce(
      (strlen(StockCode) = 5 AND StockCode BETWEEN '00000' AND '99999')
      OR (strlen(StockCode) = 6 AND substr(StockCode, 1, 5) BETWEEN '00000' AND '99999'
          AND ascii(substr(StockCode, 6, 1)) BETWEEN 65 AND 90),
      true)
),
{p}dup_keys AS (
  SELECT InvoiceNo, StockCode, CustomerID FROM {p}step4
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND CustomerID IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) > 1
),
{p}step5 AS (
  SELECT s.* FROM {p}step4 s
  WHERE NOT EXISTS (SELECT 1 FROM {p}dup_keys d WHERE d.InvoiceNo = s.InvoiceNo
                    AND d.StockCode = s.StockCode AND d.CustomerID = s.CustomerID)
),
{p}desc_counts AS (
  SELECT StockCode, Description, count(*) AS n FROM {p}step5 WHERE StockCode IS NOT NULL GROUP BY 1, 2
),
{p}modes AS (
  SELECT StockCode, Description AS canon FROM (
    SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, Description ASC) AS rn FROM {p}desc_counts
  ) WHERE rn = 1
),
{p}clean AS (
  SELECT s.InvoiceNo, s.StockCode, coalesce(m.canon, s.Description) AS Description, s.Quantity,
         s.InvoiceDate, s.UnitPrice, s.CustomerID, s.Country
  FROM {p}step5 s LEFT JOIN {p}modes m ON s.StockCode = m.StockCode
)
"""


def clean_ctes(source: str, p: str = "") -> str:
    """CTEs ``{p}staged`` to ``{p}clean``: staging and every cleaning rule over table or CTE ``source``."""
    return CLEAN_CTES_TEMPLATE.format(p=p).replace("{source}", source)


STAR_CTES = (
    "\nWITH "
    + clean_ctes("invoice_lines")
    + r""",
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY CustomerID ASC NULLS FIRST, Country ASC NULLS FIRST) AS INTEGER)
           AS customer_key, CustomerID, Country
  FROM (SELECT DISTINCT CustomerID, Country FROM clean WHERE CustomerID IS NOT NULL)
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY StockCode) AS INTEGER) AS product_key, StockCode, Description
  FROM (SELECT StockCode, min(Description) AS Description FROM clean WHERE StockCode IS NOT NULL GROUP BY 1)
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         d AS full_date,
         CAST(year(d) AS SMALLINT) AS year_col,
         CAST(month(d) AS TINYINT) AS month_col,
         strftime(d, '%B') AS month_name,
         strftime(d, '%Y-%m') AS year_month_col,
         CAST(day(d) AS TINYINT) AS day_col,
         strftime(d, '%A') AS weekday_name
  FROM (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS d FROM clean WHERE InvoiceDate IS NOT NULL)
),
fact_base AS (
  SELECT CAST(year(c.InvoiceDate) * 10000 + month(c.InvoiceDate) * 100 + day(c.InvoiceDate) AS INTEGER)
           AS date_key,
         dc.customer_key, dp.product_key, c.InvoiceNo, c.Quantity, c.UnitPrice,
         CAST(c.Quantity * c.UnitPrice AS DECIMAL(12,2)) AS total_amount
  FROM clean c
  JOIN dim_customer dc ON c.CustomerID = dc.CustomerID AND c.Country = dc.Country
  JOIN dim_product dp ON c.StockCode = dp.StockCode
  WHERE c.Quantity > 0 AND c.UnitPrice > 0 AND c.InvoiceDate IS NOT NULL
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY InvoiceNo, product_key, customer_key, date_key, Quantity, UnitPrice)
              AS BIGINT) AS sales_key,
         date_key, customer_key, product_key, InvoiceNo, Quantity, UnitPrice, total_amount
  FROM fact_base
)
"""
)

STAGE_INVOICE_LINES_SQL = STAR_CTES + "SELECT * FROM staged"

CLEAN_INVOICE_LINES_SQL = STAR_CTES + "SELECT * FROM clean"

BUILD_DIM_CUSTOMER_SQL = STAR_CTES + "SELECT * FROM dim_customer"

BUILD_DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"

BUILD_DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"

BUILD_FACT_SALES_SQL = STAR_CTES + "SELECT * FROM fact"

STAR_ORPHAN_CHECKS_SQL = STAR_CTES + """
SELECT
  CAST(count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_date)) AS BIGINT) AS missing_dates,
  CAST(count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)) AS BIGINT)
    AS missing_customers,
  CAST(count(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product)) AS BIGINT)
    AS missing_products
FROM fact
"""

SALES_BY_PRODUCT_SQL = STAR_CTES + """
SELECT p.StockCode, p.Description, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales
FROM fact f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_key, p.StockCode, p.Description
ORDER BY total_sales DESC, p.StockCode
"""

SALES_BY_CUSTOMER_SQL = STAR_CTES + """
SELECT c.CustomerID, c.Country, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales
FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.CustomerID, c.Country
ORDER BY total_sales DESC, c.CustomerID, c.Country NULLS FIRST
"""

SALES_BY_MONTH_SQL = STAR_CTES + """
SELECT d.year_month_col, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales
FROM fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year_month_col
ORDER BY d.year_month_col
"""

VALID_STOCK_CODE_SQL = """(
  (strlen(StockCode) = 5 AND StockCode BETWEEN '00000' AND '99999')
  OR (strlen(StockCode) = 6 AND substr(StockCode, 1, 5) BETWEEN '00000' AND '99999'
      AND ascii(substr(StockCode, 6, 1)) BETWEEN 65 AND 90))"""


def _quality_sql(layer: str) -> str:
    return STAR_CTES + f"""
SELECT
  CAST(count(*) FILTER (WHERE upper(InvoiceNo) LIKE 'C%') AS BIGINT) AS cancelled_invoice_count,
  CAST(count(*) FILTER (WHERE coalesce(Quantity <= 0 OR UnitPrice <= 0, false)) AS BIGINT)
    AS invalid_quantity_unitprice_count,
  CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS missing_customerid_count,
  CAST(count(*) FILTER (WHERE StockCode IS NOT NULL AND NOT {VALID_STOCK_CODE_SQL}) AS BIGINT)
    AS invalid_stockcode_count,
  CAST((SELECT count(*) FROM (SELECT 1 FROM {layer} GROUP BY InvoiceNo, StockCode, CustomerID
                              HAVING count(*) > 1)) AS BIGINT) AS duplicates_count,
  CAST(count(*) FILTER (WHERE Description IS NULL OR trim(Description, ' ') = '') AS BIGINT)
    AS empty_description_count,
  CAST((SELECT count(*) FROM (SELECT StockCode FROM {layer} WHERE Description IS NOT NULL GROUP BY StockCode
                              HAVING count(DISTINCT Description) > 1)) AS BIGINT)
    AS non_canonical_description_count,
  CAST(count(*) AS BIGINT) AS total_rows
FROM {layer}
"""


CLEAN_DATA_VERIFICATION_SQL = _quality_sql("clean")

STAGING_QUALITY_REPORT_SQL = _quality_sql("staged")

CANONICAL_DESCRIPTIONS_SQL = STAR_CTES + """
SELECT d.StockCode, m.canon AS description, CAST(sum(d.n) AS BIGINT) AS lines,
       CAST(count(d.Description) AS BIGINT) AS variants,
       CAST(coalesce(sum(d.n) FILTER (WHERE d.Description IS DISTINCT FROM m.canon), 0) AS BIGINT) AS replaced_lines
FROM desc_counts d JOIN modes m ON d.StockCode = m.StockCode
GROUP BY d.StockCode, m.canon
"""

CANCELLED_INVOICES_SQL = STAR_CTES + """
SELECT InvoiceNo, upper(InvoiceNo) LIKE 'C%' AS is_cancellation, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(Quantity * UnitPrice), 0) AS DECIMAL(22,2)) AS amount
FROM staged
WHERE upper(InvoiceNo) LIKE 'C%' OR InvoiceNo IN (SELECT InvoiceNo FROM cancel_orig)
GROUP BY InvoiceNo
"""

INVALID_STOCK_CODES_SQL = STAR_CTES + f"""
SELECT StockCode, CAST(count(*) AS BIGINT) AS lines, CAST(sum(Quantity * UnitPrice) AS DECIMAL(22,2)) AS amount
FROM staged WHERE StockCode IS NOT NULL AND NOT {VALID_STOCK_CODE_SQL}
GROUP BY StockCode
"""

DUPLICATE_KEY_GROUPS_SQL = STAR_CTES + """
SELECT InvoiceNo, StockCode, CustomerID, CAST(count(*) AS BIGINT) AS rows, CAST(sum(Quantity) AS BIGINT) AS quantity
FROM step4
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND CustomerID IS NOT NULL
GROUP BY InvoiceNo, StockCode, CustomerID HAVING count(*) > 1
"""

CUSTOMERS_IN_SEVERAL_COUNTRIES_SQL = STAR_CTES + """
SELECT CustomerID, CAST(count(*) AS BIGINT) AS keys,
       list_sort(list(Country) FILTER (WHERE Country IS NOT NULL)) AS countries
FROM dim_customer GROUP BY CustomerID HAVING count(*) >= 2
"""

CUSTOMER_REGIONS_SQL = STAR_CTES + r"""
, regions AS (
  SELECT c.customer_key, c.Country, r.Region FROM (
    SELECT customer_key, regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country FROM dim_customer) c
  LEFT JOIN country_regions r ON r.country_key = c.Country
)
SELECT * FROM regions
"""

CLEAN_INVOICE_LINES_KEEP_FIRST_SQL = STAR_CTES.replace(
    """step5 AS (
  SELECT s.* FROM step4 s
  WHERE NOT EXISTS (SELECT 1 FROM dup_keys d WHERE d.InvoiceNo = s.InvoiceNo
                    AND d.StockCode = s.StockCode AND d.CustomerID = s.CustomerID)
),""",
    """step5 AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM (
    SELECT *, row_number() OVER (
      PARTITION BY InvoiceNo, StockCode, CustomerID
      ORDER BY InvoiceDate ASC NULLS FIRST, Quantity ASC NULLS FIRST, UnitPrice ASC NULLS FIRST,
               Description ASC NULLS FIRST, Country ASC NULLS FIRST) AS rn
    FROM step4 WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND CustomerID IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM step4 WHERE InvoiceNo IS NULL OR StockCode IS NULL OR CustomerID IS NULL
),""",
) + "SELECT * FROM clean"

REPORT_CTES = CUSTOMER_REGIONS_SQL.replace("SELECT * FROM regions", "") + """
, fact_dated AS (
  SELECT f.*, d.full_date, d.year_month_col FROM fact f JOIN dim_date d ON f.date_key = d.date_key
)
"""

SALES_BY_COUNTRY_MONTH_SQL = REPORT_CTES + """
SELECT c.Country, f.year_month_col, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(DISTINCT f.InvoiceNo) AS BIGINT) AS invoices, CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_dated f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.Country, f.year_month_col
"""

SALES_BY_REGION_MONTH_SQL = REPORT_CTES + """
SELECT r.Region, f.year_month_col, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_dated f LEFT JOIN regions r ON f.customer_key = r.customer_key
GROUP BY r.Region, f.year_month_col
"""

_CUSTOMER_MONTHS = """
, cm AS (
  SELECT DISTINCT c.CustomerID, f.year_month_col
  FROM fact_dated f JOIN dim_customer c ON f.customer_key = c.customer_key
),
firsts AS (SELECT CustomerID, min(year_month_col) AS first_month FROM cm GROUP BY CustomerID)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = REPORT_CTES + _CUSTOMER_MONTHS + """
SELECT cm.year_month_col, CAST(count(*) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE cm.year_month_col = f.first_month) AS BIGINT) AS new,
       CAST(count(*) - count(*) FILTER (WHERE cm.year_month_col = f.first_month) AS BIGINT) AS returning
FROM cm JOIN firsts f ON cm.CustomerID = f.CustomerID
GROUP BY cm.year_month_col
"""

CUSTOMER_COHORT_RETENTION_SQL = REPORT_CTES + _CUSTOMER_MONTHS + """
, sizes AS (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month),
activity AS (
  SELECT f.first_month AS cohort_month,
         CAST((CAST(substr(cm.year_month_col, 1, 4) AS INTEGER) * 12 + CAST(substr(cm.year_month_col, 6, 2) AS INTEGER))
            - (CAST(substr(f.first_month, 1, 4) AS INTEGER) * 12 + CAST(substr(f.first_month, 6, 2) AS INTEGER))
              AS INTEGER) AS months_since,
         count(*) AS active
  FROM cm JOIN firsts f ON cm.CustomerID = f.CustomerID
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.active AS BIGINT) AS active,
       a.active / s.cohort_size AS retention
FROM activity a JOIN sizes s ON a.cohort_month = s.first_month
"""

DAILY_SALES_ROLLING_7D_SQL = REPORT_CTES + """
, daily AS (
  SELECT d.full_date, CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(22,2)) AS day_sales
  FROM dim_date d LEFT JOIN fact f ON f.date_key = d.date_key GROUP BY d.full_date
)
SELECT a.full_date, a.day_sales,
       CAST((SELECT sum(b.day_sales) FROM daily b WHERE b.full_date BETWEEN a.full_date - 6 AND a.full_date)
            AS DECIMAL(22,2)) AS rolling_7d
FROM daily a
"""

PURCHASE_INTERVALS_SQL = REPORT_CTES + """
, days AS (SELECT DISTINCT customer_key, full_date AS d FROM fact_dated)
SELECT customer_key, CAST(count(*) AS BIGINT) AS purchase_days, min(d) AS first_purchase, max(d) AS last_purchase,
       CAST(date_diff('day', min(d), max(d)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days
FROM days GROUP BY customer_key HAVING count(*) >= 2
"""

PRODUCT_RETURN_RATES_SQL = STAR_CTES + """
, agg AS (
  SELECT StockCode,
    CAST(coalesce(sum(Quantity) FILTER (WHERE NOT (upper(InvoiceNo) LIKE 'C%') AND Quantity > 0), 0) AS BIGINT) AS sold_units,
    CAST(coalesce(-sum(Quantity) FILTER (WHERE upper(InvoiceNo) LIKE 'C%' AND Quantity < 0), 0) AS BIGINT) AS returned_units,
    count(*) FILTER (WHERE upper(InvoiceNo) LIKE 'C%') AS cancel_lines
  FROM staged WHERE StockCode IS NOT NULL AND Quantity IS NOT NULL GROUP BY StockCode
)
SELECT StockCode, sold_units, returned_units,
       CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate
FROM agg WHERE cancel_lines > 0
"""

BASKET_SIZE_BY_MONTH_SQL = STAR_CTES + """
, per_invoice AS (
  SELECT InvoiceNo, min(date_key) AS d, count(DISTINCT product_key) AS products, sum(total_amount) AS value
  FROM fact GROUP BY InvoiceNo
)
SELECT strftime(CAST(strptime(CAST(d AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') AS year_month_col,
       CAST(count(*) AS BIGINT) AS invoices, avg(products) AS avg_products,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_invoice_value
FROM per_invoice GROUP BY 1
"""

STAGING_DEFECTS_BY_COUNTRY_SQL = STAR_CTES + f"""
SELECT Country, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE upper(InvoiceNo) LIKE 'C%') AS BIGINT) AS cancelled_lines,
       CAST(count(*) FILTER (WHERE coalesce(Quantity <= 0 OR UnitPrice <= 0, false)) AS BIGINT) AS non_positive_lines,
       CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS guest_lines,
       CAST(count(*) FILTER (WHERE StockCode IS NOT NULL AND NOT {VALID_STOCK_CODE_SQL}) AS BIGINT) AS invalid_code_lines
FROM staged GROUP BY Country
"""
