"""DuckDB reference SQL for the storage queries."""

from farmgate.queries.shared_sql import LATEST_BATCH, MONTH, summary

RAW_RECORDS_BY_MONTH = """
SELECT *, year(collected_at)::INT AS collection_year, month(collected_at)::INT AS collection_month
FROM raw_quotes"""

CURATED_SUMMARY = summary(LATEST_BATCH)

MERGED_SUMMARY = f"""
SELECT * FROM ({summary("quotes")}) JOIN (
    SELECT product, region,
           CASE count(*) FILTER (collected_at >= TIMESTAMP '2024-07-01')
                WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
    FROM quotes GROUP BY ALL) USING (product, region)"""

_TABLE_METRICS = """count(*) AS rows_after, count(DISTINCT region) AS n_regions,
    sum(price) AS price_total"""
TABLE_LOADS = f"""
SELECT 'create' AS load_name, count(*) AS rows_written, {_TABLE_METRICS}
FROM quotes WHERE ref_date < DATE '2023-01-01'
UNION ALL
SELECT 'append', count(*) FILTER (ref_date IS NULL OR ref_date >= DATE '2023-01-01'), {_TABLE_METRICS}
FROM quotes
UNION ALL
SELECT 'replace', count(*), {_TABLE_METRICS} FROM quotes WHERE price > 0"""

SOY_SEASON = """
SELECT *, year(ref_date)::INT AS ref_year, month(ref_date)::INT AS ref_month
FROM quotes WHERE product = 'soja' AND ref_date BETWEEN DATE '2022-11-15' AND DATE '2023-04-10'"""

BACKFILLED_MONTHS = f"""
SELECT {MONTH} AS month,
       count(*) FILTER (collected_at IS NULL OR collected_at < TIMESTAMP '2024-07-01')
           AS rows_before,
       count(*) FILTER (collected_at >= TIMESTAMP '2024-07-01') AS rows_added,
       count(*) AS rows_after, sum(price) AS price_total
FROM quotes GROUP BY ALL"""

LOOKUP_RESULTS = """
WITH stored AS (
    SELECT 1 AS load_no, * FROM quotes WHERE collected_at < TIMESTAMP '2024-01-01'
    UNION ALL SELECT 2, * FROM quotes)
SELECT load_no, lookup, stored.* EXCLUDE (load_no)
FROM stored, LATERAL (VALUES
    ('region', region = 'VALE DO TEMBIRUÇU - MT'),
    ('product_price', product = 'cafe' AND price BETWEEN 1500 AND 5000),
    ('product_date', product = 'milho' AND ref_date BETWEEN DATE '2023-10-15' AND DATE '2024-02-14')
) lookups(lookup, is_found) WHERE is_found"""
