"""Plain-SQL statements of the basket listings and pair statistics.

Frequent itemsets of any size are found level by level in a recursive
statement: each level extends the sets present in a basket by a larger item
of the same basket and keeps the sets held by at least 1% of all baskets.
Rules take every split of each set by bit mask.
"""

from tillroll.operators.rfm_sql import RFM_CTES

BASKET_CTES = RFM_CTES + """
, items AS (SELECT DISTINCT InvoiceNo, product_key FROM fact WHERE InvoiceNo IS NOT NULL),
n_baskets AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
item_counts AS (SELECT product_key, count(*) AS invoices FROM items GROUP BY product_key),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS together
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.product_key < b.product_key
  GROUP BY 1, 2
),
affinity AS (
  SELECT p.product_a, p.product_b, CAST(p.together AS BIGINT) AS together,
         CAST(ca.invoices AS BIGINT) AS count_a, CAST(cb.invoices AS BIGINT) AS count_b,
         p.together / (SELECT n FROM n_baskets) AS support,
         p.together / ca.invoices AS confidence_ab,
         p.together / cb.invoices AS confidence_ba,
         CAST(p.together * (SELECT n FROM n_baskets) AS DOUBLE) / (ca.invoices * cb.invoices) AS lift
  FROM pairs p JOIN item_counts ca ON ca.product_key = p.product_a JOIN item_counts cb ON cb.product_key = p.product_b
)
"""

INVOICE_BASKETS_SQL = BASKET_CTES + """
SELECT InvoiceNo, list(product_key ORDER BY product_key) AS items FROM items GROUP BY InvoiceNo
"""

TOP_PRODUCTS_BY_INVOICES_SQL = BASKET_CTES + """
SELECT product_key, CAST(invoices AS BIGINT) AS invoices FROM item_counts
ORDER BY invoices DESC, product_key LIMIT 100
"""

PRODUCT_PAIR_AFFINITY_SQL = BASKET_CTES + "SELECT * FROM affinity"

PRODUCT_RECOMMENDATIONS_SQL = BASKET_CTES + """
, both_ways AS (
  SELECT product_a AS product_key, product_b AS partner_key, together, confidence_ab AS confidence, lift FROM affinity
  UNION ALL
  SELECT product_b, product_a, together, confidence_ba, lift FROM affinity
)
SELECT product_key, CAST(pick AS INTEGER) AS pick, partner_key, together, confidence, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY confidence DESC, lift DESC, partner_key) AS pick
  FROM both_ways
) WHERE pick <= 5
"""

BASKET_RULES_BY_REGION_SQL = BASKET_CTES + """
, r_items AS (
  SELECT DISTINCT r.Region, f.InvoiceNo, f.product_key
  FROM fact f LEFT JOIN regions r ON f.customer_key = r.customer_key WHERE f.InvoiceNo IS NOT NULL
),
r_n AS (SELECT Region, count(DISTINCT InvoiceNo) AS n FROM r_items GROUP BY Region),
r_counts AS (SELECT Region, product_key, count(*) AS c FROM r_items GROUP BY Region, product_key),
r_pairs AS (
  SELECT a.Region, a.product_key AS product_a, b.product_key AS product_b, count(*) AS together
  FROM r_items a JOIN r_items b
    ON a.InvoiceNo = b.InvoiceNo AND a.Region IS NOT DISTINCT FROM b.Region AND a.product_key < b.product_key
  GROUP BY 1, 2, 3
)
SELECT p.Region, p.product_a, p.product_b, CAST(p.together AS BIGINT) AS together,
       p.together / n.n AS support,
       CAST(p.together * n.n AS DOUBLE) / (ca.c * cb.c) AS lift
FROM r_pairs p
JOIN r_n n ON n.Region IS NOT DISTINCT FROM p.Region
JOIN r_counts ca ON ca.Region IS NOT DISTINCT FROM p.Region AND ca.product_key = p.product_a
JOIN r_counts cb ON cb.Region IS NOT DISTINCT FROM p.Region AND cb.product_key = p.product_b
WHERE 100 * p.together >= n.n
"""


def _itemsets_ctes(source: str) -> str:
    """Level-wise frequent itemsets of any size over basket items ``source``; support counted against all baskets."""
    return f"""
, level (k, InvoiceNo, items, last) AS (
  SELECT 1, InvoiceNo, [product_key], product_key FROM (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS c FROM {source}
  ) WHERE 100 * c >= (SELECT n FROM n_baskets)
  UNION ALL
  SELECT k, InvoiceNo, items, last FROM (
    SELECT l.k + 1 AS k, l.InvoiceNo, list_append(l.items, i.product_key) AS items, i.product_key AS last,
           count(*) OVER (PARTITION BY list_append(l.items, i.product_key)) AS c
    FROM level l JOIN {source} i ON i.InvoiceNo = l.InvoiceNo AND i.product_key > l.last
  ) WHERE 100 * c >= (SELECT n FROM n_baskets)
),
fsets AS (SELECT items, CAST(count(*) AS BIGINT) AS freq FROM level GROUP BY items)
"""


_RULES = """
, splits AS (
  SELECT items, freq AS fac, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM fsets WHERE len(items) >= 2
),
sides AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS ante,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS cons, fac
  FROM splits
),
counted AS (
  SELECT s.ante, s.cons, s.fac, a.freq AS fa, c.freq AS fc, (SELECT n FROM n_baskets) AS n
  FROM sides s JOIN fsets a ON a.items = s.ante JOIN fsets c ON c.items = s.cons
  WHERE CAST(s.fac AS HUGEINT) * (SELECT n FROM n_baskets) >= CAST(a.freq AS HUGEINT) * c.freq
),
m AS (SELECT *, fa / n AS a, fc / n AS c, fac / n AS s FROM counted)
SELECT array_to_string(ante, ',') AS antecedents, array_to_string(cons, ',') AS consequents,
       a AS antecedent_support, c AS consequent_support, s AS support,
       s / a AS confidence, s / (a * c) AS lift, CAST(1.0 AS DOUBLE) AS representativity, s - a * c AS leverage,
       CASE WHEN s / a <> 1.0 THEN (1 - c) / (1 - s / a) END AS conviction,
       CASE WHEN greatest(s * (1 - a), a * (c - s)) = 0 THEN 0.0
            ELSE (s - a * c) / greatest(s * (1 - a), a * (c - s)) END AS zhangs_metric,
       s / (a + c - s) AS jaccard,
       CASE WHEN c = 1.0 THEN 0.0 ELSE (s / a - c) / (1 - c) END AS certainty,
       (s / a + s / c) / 2 AS kulczynski
FROM m
ORDER BY lift DESC, antecedents, consequents
"""

_TOP_ITEMS = """
, top_items AS (
  SELECT i.* FROM items i
  JOIN (SELECT product_key FROM item_counts ORDER BY invoices DESC, product_key LIMIT 100) t
    ON i.product_key = t.product_key
)
"""

FREQUENT_ITEMSETS_ALL_PRODUCTS_SQL = (
    BASKET_CTES.replace("WITH ", "WITH RECURSIVE ", 1)
    + _itemsets_ctes("items")
    + "SELECT items, freq, freq / (SELECT n FROM n_baskets) AS support FROM fsets"
)

FREQUENT_ITEMSETS_SQL = (
    BASKET_CTES.replace("WITH ", "WITH RECURSIVE ", 1)
    + _TOP_ITEMS
    + _itemsets_ctes("top_items")
    + "SELECT items, freq, freq / (SELECT n FROM n_baskets) AS support FROM fsets"
)

ASSOCIATION_RULES_ALL_PRODUCTS_SQL = BASKET_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + _itemsets_ctes("items") + _RULES

MARKET_BASKET_RULES_SQL = (
    BASKET_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + _TOP_ITEMS + _itemsets_ctes("top_items") + _RULES
)
