"""Plain-SQL statements of customer scoring and the marts built on it.

Scoring is written once for a ``snap`` column, so the same statement scores
one history (a single snap), the history before and after a cut date, or the
history up to every month end.  Order statistics for the quintile edges are
picked by rank inside each snap.
"""

from tillroll.operators.star_sql import REPORT_CTES

SEGMENT_CASE = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 3 AND m_score >= 3 THEN 'Potential Loyalist'
    WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'Recent Users'
    WHEN r_score = 4 AND f_score = 1 AND m_score <= 2 THEN 'Promising'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Can''t Lose Them'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'Needs Attention'
    WHEN r_score = 3 AND f_score <= 2 THEN 'About to Sleep'
    WHEN r_score >= 3 AND m_score <= 2 THEN 'Price Sensitive'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
    ELSE 'Lost' END"""


def _ordinal(rank: str) -> str:
    return f"CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) END"


def scoring_ctes(base: str, p: str) -> str:
    """CTEs ``{p}metrics`` and ``{p}scored`` over ``base`` (snap, customer_key, InvoiceNo, total_amount, sale_date)."""
    cuts = ", ".join(
        f"max(m_cut) FILTER (WHERE k = {k}) AS m{k}, max(r_cut) FILTER (WHERE k = {k}) AS r{k}" for k in range(1, 5)
    )
    m_bins = " + ".join(f"CAST(monetary > m{k} AS INTEGER)" for k in range(1, 5))
    r_bins = " + ".join(f"CAST(recency > r{k} AS INTEGER)" for k in range(1, 5))
    return f"""
, {p}adate AS (SELECT snap, max(sale_date) + 1 AS a FROM {base} GROUP BY snap),
{p}metrics AS (
  SELECT b.snap, b.customer_key,
         CAST(date_diff('day', max(b.sale_date), a.a) AS INTEGER) AS recency,
         CAST(max(b.sale_date) AS TIMESTAMP) AS last_purchase_date,
         CAST(count(DISTINCT b.InvoiceNo) AS BIGINT) AS frequency,
         CAST(sum(b.total_amount) AS DECIMAL(22,2)) AS monetary
  FROM {base} b JOIN {p}adate a ON a.snap = b.snap
  GROUP BY b.snap, b.customer_key, a.a
),
{p}ranked AS (
  SELECT *, count(*) OVER (PARTITION BY snap) AS n,
         row_number() OVER (PARTITION BY snap ORDER BY monetary, customer_key) AS rm,
         row_number() OVER (PARTITION BY snap ORDER BY recency, customer_key) AS rr,
         row_number() OVER (PARTITION BY snap ORDER BY frequency, customer_key) AS rf
  FROM {p}metrics
),
{p}pos AS (
  SELECT s.snap, s.n, t.k, ((s.n - 1) * t.k) // 5 AS i, ((s.n - 1) * t.k) % 5 AS j
  FROM (SELECT DISTINCT snap, n FROM {p}ranked) s, range(0, 6) t(k)
),
{p}edges AS (
  SELECT p.snap, p.k,
         m0.monetary * (5 - p.j) + coalesce(m1.monetary * p.j, 0) AS m_edge,
         r0.recency * (5 - p.j) + coalesce(r1.recency * p.j, 0) AS r_edge,
         m0.monetary AS m_cut, r0.recency AS r_cut
  FROM {p}pos p
  JOIN {p}ranked m0 ON m0.snap = p.snap AND m0.rm = p.i + 1
  LEFT JOIN {p}ranked m1 ON m1.snap = p.snap AND m1.rm = p.i + 2 AND p.j > 0
  JOIN {p}ranked r0 ON r0.snap = p.snap AND r0.rr = p.i + 1
  LEFT JOIN {p}ranked r1 ON r1.snap = p.snap AND r1.rr = p.i + 2 AND p.j > 0
),
{p}bins AS (
  SELECT snap, count(DISTINCT m_edge) < 6 AS m_fallback, count(DISTINCT r_edge) < 6 AS r_fallback, {cuts}
  FROM {p}edges GROUP BY snap
),
{p}scores AS (
  SELECT r.snap, r.customer_key, r.recency, r.last_purchase_date, r.frequency, r.monetary,
         CAST(6 - CASE WHEN b.r_fallback THEN {_ordinal('rr')} ELSE 1 + {r_bins} END AS INTEGER) AS r_score,
         CAST({_ordinal('rf')} AS INTEGER) AS f_score,
         CAST(CASE WHEN b.m_fallback THEN {_ordinal('rm')} ELSE 1 + {m_bins} END AS INTEGER) AS m_score
  FROM {p}ranked r JOIN {p}bins b ON r.snap = b.snap
),
{p}scored AS (
  SELECT *, concat(CAST(r_score AS VARCHAR), CAST(f_score AS VARCHAR), CAST(m_score AS VARCHAR)) AS rfm_score,
         {SEGMENT_CASE} AS segment
  FROM {p}scores
)
"""


SALE_DATE = "CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)"

RFM_CTES = (
    REPORT_CTES
    + f"""
, hist AS (SELECT 0 AS snap, customer_key, InvoiceNo, total_amount, {SALE_DATE} AS sale_date FROM fact)
"""
    + scoring_ctes("hist", "")
    + """
, customers_scored AS (
  SELECT s.*, r.Country, r.Region FROM scored s JOIN regions r ON s.customer_key = r.customer_key
),
segments AS (
  SELECT customer_key, Country, Region, recency, frequency, monetary, r_score, f_score, m_score, rfm_score,
         segment, last_purchase_date
  FROM customers_scored WHERE Region IS NOT NULL
)
"""
)

RFM_METRICS_SQL = RFM_CTES + "SELECT customer_key, recency, last_purchase_date, frequency, monetary FROM metrics"

RFM_SCORES_SQL = RFM_CTES + """
SELECT customer_key, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM scored
"""

RFM_CUSTOMER_SEGMENTS_SQL = RFM_CTES + "SELECT * FROM segments"

RFM_INVALID_COUNTRIES_SQL = RFM_CTES + """
SELECT customer_key, recency, last_purchase_date, frequency, monetary, r_score, f_score, m_score, rfm_score,
       segment, Country, Region
FROM customers_scored WHERE Region IS NULL
"""

SEGMENT_MEMBERS_SQL = RFM_CTES + "SELECT * FROM segments WHERE segment = 'Champions'"

TOP_SPENDERS_SQL = RFM_CTES + """
SELECT customer_key, monetary, frequency, recency, segment FROM segments
ORDER BY monetary DESC, customer_key LIMIT 10
"""

CHAMPIONS_MEDIAN_CHECK_SQL = RFM_CTES + """
SELECT median(CAST(monetary AS DOUBLE)) FILTER (WHERE segment = 'Champions') AS champions_median,
       median(CAST(monetary AS DOUBLE)) AS overall_median
FROM segments HAVING count(*) > 0
"""

SEGMENT_SPEND_DISTRIBUTION_SQL = RFM_CTES + """
, q AS (
  SELECT segment, count(*) AS customers,
         quantile_cont(CAST(monetary AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(monetary AS DOUBLE), 0.75) AS q3
  FROM segments GROUP BY segment
),
w AS (
  SELECT q.segment, q.customers, q.q1, q.median, q.q3,
         min(CAST(s.monetary AS DOUBLE)) FILTER (WHERE CAST(s.monetary AS DOUBLE) >= q.q1 - 1.5 * (q.q3 - q.q1))
           AS whisker_low,
         max(CAST(s.monetary AS DOUBLE)) FILTER (WHERE CAST(s.monetary AS DOUBLE) <= q.q3 + 1.5 * (q.q3 - q.q1))
           AS whisker_high
  FROM q JOIN segments s ON s.segment = q.segment
  GROUP BY q.segment, q.customers, q.q1, q.median, q.q3
)
SELECT w.segment, CAST(w.customers AS BIGINT) AS customers, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       CAST(count(*) FILTER (WHERE CAST(s.monetary AS DOUBLE) < w.whisker_low
                                OR CAST(s.monetary AS DOUBLE) > w.whisker_high) AS BIGINT) AS outliers
FROM w JOIN segments s ON s.segment = w.segment
GROUP BY w.segment, w.customers, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high
"""

SEGMENT_SUMMARY_SQL = RFM_CTES + """
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       count(*) / (SELECT count(*) FROM segments) AS share,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       CAST(sum(monetary) AS DECIMAL(22,2)) AS total_monetary,
       CAST(sum(monetary) AS DOUBLE) / count(*) AS avg_monetary
FROM segments GROUP BY segment
"""

SEGMENT_BY_REGION_SQL = RFM_CTES + """
SELECT Region, segment, CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DECIMAL(22,2)) AS total_monetary
FROM segments GROUP BY Region, segment
"""

KPI_CUBE_SQL = RFM_CTES + """
SELECT concat_ws(',', CASE WHEN grouping(m) = 0 THEN 'month' END, CASE WHEN grouping(Region) = 0 THEN 'region' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS filters,
       m AS year_month_col, Region, segment, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(DISTINCT InvoiceNo), 0) AS avg_invoice_value
FROM (
  SELECT strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS m, s.Region, s.segment,
         f.total_amount, f.InvoiceNo, c.CustomerID
  FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN customers_scored s ON f.customer_key = s.customer_key
) GROUP BY CUBE (m, Region, segment)
"""

SEGMENT_MIGRATION_SQL = (
    REPORT_CTES
    + f"""
, hist_b AS (
  SELECT 0 AS snap, customer_key, InvoiceNo, total_amount, {SALE_DATE} AS sale_date FROM fact
  WHERE {SALE_DATE} <= DATE '2024-06-30'
),
hist_a AS (SELECT 0 AS snap, customer_key, InvoiceNo, total_amount, {SALE_DATE} AS sale_date FROM fact)
"""
    + scoring_ctes("hist_b", "b_")
    + scoring_ctes("hist_a", "a_")
    + """
SELECT b.segment AS segment_before, a.segment AS segment_after, CAST(count(*) AS BIGINT) AS customers
FROM a_scored a LEFT JOIN b_scored b ON a.customer_key = b.customer_key
GROUP BY b.segment, a.segment
"""
)

RFM_MONTHLY_SNAPSHOTS_SQL = (
    REPORT_CTES
    + f"""
, month_ends AS (SELECT DISTINCT last_day({SALE_DATE}) AS m FROM fact),
hist AS (
  SELECT e.m AS snap, f.customer_key, f.InvoiceNo, f.total_amount, {SALE_DATE} AS sale_date
  FROM fact f JOIN month_ends e ON {SALE_DATE} <= e.m
)
"""
    + scoring_ctes("hist", "")
    + """
SELECT strftime(snap, '%Y-%m') AS year_month_col, segment, CAST(count(*) AS BIGINT) AS customers
FROM scored GROUP BY snap, segment
"""
)
