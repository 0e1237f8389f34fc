"""Plain-SQL statements of the export-file delivery log and late-line counts.

The engine the tests use renders a record's bytes as text with every
non-printable, non-ASCII, quote or backslash byte written as ``\\xHH``.  Quotes
are turned back first (a real backslash is itself escaped, so this is
unambiguous); commas, digits and dates are unchanged, so record structure, the
null marker (``\\x5CN``) and the date field can be judged on that text.
"""

from tillroll.operators.star_sql import STAGED_SELECT, STAR_CTES, VALID_STOCK_CODE_SQL, clean_ctes
# The grammar of a record with a comma in front, without the possessive repeats that this SQL dialect lacks.
FIELD_REGEX = r',("(?:[^"]|"")*"|[^,"]*)'
RECORD_REGEX = r'(?:,(?:"(?:[^"]|"")*"|[^,"]*)){8}'

FEED_FILE_DELIVERIES_SQL = r"""
WITH per AS (SELECT file_name, landed_at, count(*) AS n FROM invoice_files GROUP BY 1, 2),
firsts AS (
  SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM per GROUP BY 1
),
first_lines AS (
  SELECT f.* FROM invoice_files f JOIN firsts s ON f.file_name = s.file_name AND f.landed_at = s.first_landed_at
),
first_size AS (
  SELECT file_name, count(*) AS first_rows, count(*) FILTER (WHERE line_no <> 1) AS data_lines
  FROM first_lines GROUP BY 1
),
matched AS (
  SELECT f.file_name, f.landed_at, count(*) AS n, count(r.line_no) AS hits
  FROM invoice_files f LEFT JOIN first_lines r
    ON f.file_name = r.file_name AND f.line_no = r.line_no AND f.record = r.record
  GROUP BY 1, 2
),
same AS (
  SELECT m.file_name, bool_and(m.n = m.hits AND m.n = s.first_rows) AS identical
  FROM matched m JOIN first_size s ON m.file_name = s.file_name GROUP BY 1
),
log AS (
  SELECT f.file_name, f.deliveries, f.first_landed_at, f.last_landed_at, s.data_lines, x.identical,
         regexp_extract(f.file_name, '^(.*)/[^/]*$', 1) AS dir
  FROM firsts f JOIN first_size s ON f.file_name = s.file_name JOIN same x ON f.file_name = x.file_name
)
SELECT a.file_name, CAST(a.deliveries AS BIGINT) AS deliveries, a.first_landed_at, a.last_landed_at,
       CAST(a.data_lines AS BIGINT) AS data_lines, a.identical,
       EXISTS (SELECT 1 FROM log b WHERE b.dir = a.dir AND b.file_name > a.file_name
                                     AND b.first_landed_at < a.first_landed_at) AS out_of_order
FROM log a
"""

LATE_FEED_LINES_SQL = (
    r"""
WITH firsts AS (SELECT file_name, min(landed_at) AS landed_at FROM invoice_files GROUP BY file_name),
recs AS (
  SELECT f.file_name, f.line_no, f.landed_at, replace(replace(regexp_replace(CAST(f.record AS VARCHAR), '\\x0D$', ''), '\x22', '"'), '\x27', '''') AS text
  FROM invoice_files f JOIN firsts s ON f.file_name = s.file_name AND f.landed_at = s.landed_at
  WHERE f.line_no <> 1
),
fields AS (
  SELECT *, CASE WHEN regexp_full_match(',' || text, '"""
    + RECORD_REGEX.replace("'", "''")
    + r"""') THEN regexp_extract_all(',' || text, '"""
    + FIELD_REGEX.replace("'", "''")
    + r"""', 1) END AS raw
  FROM recs
),
named AS (
  SELECT file_name, landed_at, raw,
         list_transform(raw, lambda x: CASE WHEN x = '\x5CN' THEN NULL
                                       WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                       ELSE x END) AS f
  FROM fields
),
valid AS (
  SELECT file_name, landed_at, f[5] AS d FROM named
  WHERE raw IS NOT NULL AND len(raw) = 8
    AND (f[4] IS NULL OR (regexp_full_match(f[4], '-?\d+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
    AND (f[6] IS NULL OR (regexp_full_match(f[6], '-?\d+(\.\d+)?') AND TRY_CAST(f[6] AS DECIMAL(10,2)) IS NOT NULL))
    AND (f[7] IS NULL OR f[7] = '' OR (regexp_full_match(f[7], '-?\d+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL))
    AND (f[5] IS NULL OR (regexp_full_match(f[5], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
                          AND try_strptime(f[5], '%m/%d/%Y %H:%M') IS NOT NULL))
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE strptime(d, '%m/%d/%Y %H:%M') < landed_at - INTERVAL 8 DAY) AS BIGINT) AS late_lines,
       min(strptime(d, '%m/%d/%Y %H:%M')) AS oldest_invoice_date
FROM valid GROUP BY file_name
"""
)

# Bytes the engine writes as \xHH: control bytes (NUL left out), quote marks,
# backslash and 0x7F-0xFF.  Decoding each back to its Latin-1 character, the
# backslash last, gives exactly the record decoded as Latin-1.
_ESCAPED = [b for b in range(1, 256) if b < 0x20 or b in (0x22, 0x27, 0x7F) or b >= 0x80]


def _latin1_text(blob_text: str) -> str:
    expr = blob_text
    for b in _ESCAPED + [0x5C]:
        expr = f"replace({expr}, '\\x{b:02X}', chr({b}))"
    return expr


_NAMED_FIELDS = ", ".join(
    f"f[{i + 1}] AS {name}"
    for i, name in enumerate(
        ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    )
)

LANDING_BASE = (
    r"""
WITH firsts AS (SELECT file_name, min(landed_at) AS landed_at FROM invoice_files GROUP BY file_name),
recs AS (
  SELECT f.file_name, f.line_no, f.landed_at,
         """
    + _latin1_text(r"regexp_replace(CAST(f.record AS VARCHAR), '\\x0D$', '')")
    + r""" AS text
  FROM invoice_files f JOIN firsts s ON f.file_name = s.file_name AND f.landed_at = s.landed_at
  WHERE f.line_no <> 1
),
fields AS (
  SELECT *, CASE WHEN regexp_full_match(',' || text, '"""
    + RECORD_REGEX.replace("'", "''")
    + r"""') THEN regexp_extract_all(',' || text, '"""
    + FIELD_REGEX.replace("'", "''")
    + r"""', 1) END AS raw
  FROM recs
),
named AS (
  SELECT file_name, line_no, landed_at, text, raw,
         list_transform(raw, lambda x: CASE WHEN x = '\N' THEN NULL
                                            WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                            ELSE x END) AS f
  FROM fields
),
checked AS (
  SELECT *, coalesce(raw IS NOT NULL AND len(raw) = 8
    AND (f[4] IS NULL OR (regexp_full_match(f[4], '-?\d+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
    AND (f[6] IS NULL OR (regexp_full_match(f[6], '-?\d+(\.\d+)?') AND TRY_CAST(f[6] AS DECIMAL(10,2)) IS NOT NULL))
    AND (f[7] IS NULL OR f[7] = '' OR (regexp_full_match(f[7], '-?\d+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL))
    AND (f[5] IS NULL OR (regexp_full_match(f[5], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
                          AND try_strptime(f[5], '%m/%d/%Y %H:%M') IS NOT NULL)), false) AS valid
  FROM named
),
landed AS (
  SELECT file_name, line_no, """
    + _NAMED_FIELDS
    + r""" FROM checked WHERE valid
)
"""
)

LANDING_CTES = LANDING_BASE + ", staged AS (" + STAGED_SELECT.format(source="landed") + ")\n"

LAND_INVOICE_FILES_SQL = LANDING_CTES + "SELECT * FROM landed"

FEED_QUARANTINE_SQL = LANDING_CTES + "SELECT file_name, line_no, text AS record FROM checked WHERE NOT valid"

STREAMING_FEED_STAGING_SQL = LANDING_CTES + "SELECT * FROM staged"

STREAMING_SALES_BY_MONTH_SQL = LANDING_CTES + f"""
SELECT strftime(InvoiceDate, '%Y-%m') AS year_month_col,
       CAST(sum(Quantity * UnitPrice) AS DECIMAL(22,2)) AS total_sales, CAST(count(*) AS BIGINT) AS lines
FROM staged
WHERE InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND CustomerID IS NOT NULL
  AND NOT (upper(InvoiceNo) LIKE 'C%') AND coalesce({VALID_STOCK_CODE_SQL}, false)
GROUP BY 1
"""

STREAMING_FEED_QUALITY_SQL = LANDING_CTES + f"""
SELECT
  CAST(count(*) FILTER (WHERE upper(InvoiceNo) LIKE 'C%') AS BIGINT) AS cancelled_invoice_count,
  CAST(count(*) FILTER (WHERE coalesce(Quantity <= 0 OR UnitPrice <= 0, false)) AS BIGINT)
    AS invalid_quantity_unitprice_count,
  CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS missing_customerid_count,
  CAST(count(*) FILTER (WHERE StockCode IS NOT NULL AND NOT {VALID_STOCK_CODE_SQL}) AS BIGINT)
    AS invalid_stockcode_count,
  CAST((SELECT count(*) FROM (SELECT 1 FROM staged GROUP BY InvoiceNo, StockCode, CustomerID
                              HAVING count(*) > 1)) AS BIGINT) AS duplicates_count,
  CAST(count(*) FILTER (WHERE Description IS NULL OR trim(Description, ' ') = '') AS BIGINT)
    AS empty_description_count,
  CAST((SELECT count(*) FROM (SELECT StockCode FROM staged WHERE Description IS NOT NULL GROUP BY StockCode
                              HAVING count(DISTINCT Description) > 1)) AS BIGINT)
    AS non_canonical_description_count,
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM checked WHERE NOT valid) AS BIGINT) AS quarantined
FROM staged
"""

BATCH_CTES = (
    LANDING_BASE
    + ", "
    + clean_ctes("landed", "b_")
    + ", "
    + STAR_CTES.replace("\nWITH \n", "\n", 1).lstrip()
    + """
, new_customers AS (
  SELECT DISTINCT CustomerID, Country FROM b_clean n
  WHERE CustomerID IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.CustomerID = n.CustomerID
                                                 AND d.Country IS NOT DISTINCT FROM n.Country)
),
ext_customer AS (
  SELECT * FROM dim_customer
  UNION ALL
  SELECT CAST((SELECT max(customer_key) FROM dim_customer)
              + row_number() OVER (ORDER BY CustomerID, Country NULLS FIRST) AS INTEGER), CustomerID, Country
  FROM new_customers
),
new_products AS (
  SELECT StockCode, min(Description) AS Description FROM b_clean n
  WHERE StockCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.StockCode = n.StockCode)
  GROUP BY StockCode
),
ext_product AS (
  SELECT * FROM dim_product
  UNION ALL
  SELECT CAST((SELECT max(product_key) FROM dim_product) + row_number() OVER (ORDER BY StockCode) AS INTEGER),
         StockCode, Description
  FROM new_products
),
batch_fact_base AS (
  SELECT CAST(year(c.InvoiceDate) * 10000 + month(c.InvoiceDate) * 100 + day(c.InvoiceDate) AS INTEGER) AS date_key,
         dc.customer_key, dp.product_key, c.InvoiceNo, c.Quantity, c.UnitPrice,
         CAST(c.Quantity * c.UnitPrice AS DECIMAL(12,2)) AS total_amount
  FROM b_clean c
  JOIN ext_customer dc ON c.CustomerID = dc.CustomerID AND c.Country = dc.Country
  JOIN ext_product dp ON c.StockCode = dp.StockCode
  WHERE c.Quantity > 0 AND c.UnitPrice > 0 AND c.InvoiceDate IS NOT NULL
)
"""
)

APPEND_DIM_CUSTOMER_MEMBERS_SQL = BATCH_CTES + "SELECT * FROM ext_customer"

APPEND_DIM_PRODUCT_MEMBERS_SQL = BATCH_CTES + "SELECT * FROM ext_product"

INCREMENTAL_FACT_APPEND_SQL = BATCH_CTES + """
SELECT CAST((SELECT max(sales_key) FROM fact)
            + row_number() OVER (ORDER BY InvoiceNo, product_key, customer_key, date_key, Quantity, UnitPrice)
            AS BIGINT) AS sales_key,
       date_key, customer_key, product_key, InvoiceNo, Quantity, UnitPrice, total_amount
FROM batch_fact_base
"""
