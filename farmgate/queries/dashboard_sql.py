"""DuckDB reference SQL for the dashboard queries."""

from farmgate.queries.shared_sql import (
    LATEST_BATCH,
    MONTH,
    box_plot_stats,
    histogram,
    summary,
)


def _headline(relation: str) -> str:
    return f"""
    SELECT count(*) AS n_quotes, count(DISTINCT product) AS n_products,
           count(DISTINCT region) AS n_regions, avg(price) AS avg_price
    FROM {relation}"""


def _moving_average(relation: str) -> str:
    return f"""
    SELECT *, avg(avg_price) OVER (PARTITION BY product ORDER BY month ROWS 2 PRECEDING)
              AS moving_avg
    FROM (SELECT product, {MONTH} AS month, avg(price) AS avg_price
          FROM {relation} WHERE ref_date IS NOT NULL GROUP BY ALL)"""


def _top_regions(relation: str) -> str:
    return f"""
    SELECT region, avg(price) AS avg_price,
           row_number() OVER (ORDER BY (sum(price) * 100)::HUGEINT / count(*) DESC, region)::INT
               AS price_rank
    FROM {relation} WHERE region IS NOT NULL
    GROUP BY region QUALIFY price_rank <= 15 ORDER BY price_rank DESC"""


def _region_boxes(relation: str) -> str:
    top_region_quotes = f"""(SELECT * FROM {relation} WHERE region IN (
        SELECT region FROM {relation} WHERE region IS NOT NULL
        GROUP BY region ORDER BY count(*) DESC, region LIMIT 15))"""
    return box_plot_stats(top_region_quotes, "region, product")


def _adaptive_histogram(relation: str) -> str:
    return histogram(relation, "greatest(5, least(30, count(*) // 3))")


def _key_figures(all_rows: str, filtered_rows: str) -> str:
    return f"""
    SELECT 'headline' AS panel, NULL::VARCHAR AS product,
           unnest(['n_quotes', 'n_products', 'n_regions', 'avg_price']) AS label,
           unnest([n_quotes, n_products, n_regions, avg_price]) AS amount
    FROM ({_headline(all_rows)})
    UNION ALL SELECT 'top_region', NULL, region, avg_price FROM ({_top_regions(filtered_rows)})
    UNION ALL SELECT 'region_median', product, region, median FROM ({_region_boxes(filtered_rows)})
    UNION ALL SELECT 'histogram', product, bin::VARCHAR, n_quotes
              FROM ({_adaptive_histogram(filtered_rows)})"""


def _format_money(column: str) -> str:
    cents = f"(abs({column}) * 100)::BIGINT"
    return f"""'R$ ' || if({column} < 0, '-', '')
        || replace(format('{{:,}}', {cents} // 100), ',', '.') || format(',{{:02d}}', {cents} % 100)
        AS {column}_label"""


DASHBOARD_FIGURES = f"""
WITH chosen AS (
    SELECT * FROM quotes
    WHERE (regexp_matches(product, '(?i)soja|milho') OR regexp_matches(region, '(?i)soja|milho'))
      AND product IN ('soja', 'milho', 'cafe')
      AND ref_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31')
{_key_figures("quotes", "chosen")}
UNION ALL SELECT 'headline', NULL, 'n_filtered', count(*) FROM chosen
UNION ALL SELECT 'moving_avg', product, strftime(month, '%Y-%m'), moving_avg
          FROM ({_moving_average("chosen")})"""

SUMMARY_FIGURES = f"""
WITH means AS (SELECT product, region, avg_price AS price FROM ({summary(LATEST_BATCH)}))
{_key_figures("means", "means")}"""

SEARCH_HITS = """
SELECT * FROM quotes
WHERE regexp_matches(product, '(?i)milho|^são|ç[uú]')
   OR regexp_matches(region, '(?i)milho|^são|ç[uú]')"""

MAIN_MARKET_QUOTES = """
SELECT * FROM quotes
WHERE product IN ('soja', 'cafe') AND region IN ('PORTO QUARAVELÃ - PR', 'VALE DO TEMBIRUÇU - MT')
  AND ref_date BETWEEN DATE '2021-03-01' AND DATE '2024-02-29'"""

FACETS = """
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY choice) AS sort_pos
FROM (SELECT 'product' AS facet, product AS choice FROM quotes
      UNION SELECT 'region', region FROM quotes
      UNION SELECT 'first_date', min(ref_date)::VARCHAR FROM quotes
      UNION SELECT 'last_date', max(ref_date)::VARCHAR FROM quotes)
WHERE choice IS NOT NULL"""

HEADLINE = _headline("quotes")

PRICE_SERIES = """
SELECT id, product, row_number() OVER (PARTITION BY product ORDER BY ref_date, id) AS seq,
       ref_date, price
FROM quotes WHERE ref_date IS NOT NULL"""

MOVING_AVERAGE = _moving_average("quotes")

TOP_REGIONS = _top_regions("quotes")

REGION_BOXES = _region_boxes("quotes")

ADAPTIVE_HISTOGRAM = _adaptive_histogram("quotes")

FORMATTED_QUOTES = f"""
SELECT id, product, region, ref_date, {_format_money("price")}, unit, collected_at FROM quotes"""

FORMATTED_SUMMARY = f"""
SELECT product, region, {_format_money("avg_price")}, {_format_money("min_price")}, {_format_money("max_price")},
       n_quotes
FROM ({summary("quotes")})"""
