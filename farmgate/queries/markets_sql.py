"""DuckDB reference SQL for the market and coverage queries."""

from farmgate.queries.shared_sql import (
    LOCATED_SACK_QUOTES,
    MONTH,
    ROUNDED_MEAN,
    SACK_QUOTES,
    percent_change,
    extract_state,
)

SEASONAL_INDEX = f"""
SELECT product, month(month)::INT AS month_of_year, count(*)::INT AS n_years,
       avg(ratio) AS seasonal_index, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (SELECT product, month, mean / avg(mean) OVER whole_year AS ratio
      FROM (SELECT product, {MONTH} AS month, avg(price) AS mean FROM {SACK_QUOTES} GROUP BY ALL)
      WINDOW whole_year AS (PARTITION BY product, year(month))
      QUALIFY count(*) OVER whole_year = 12)
GROUP BY ALL"""

LAGGED_CORRELATION = f"""
WITH monthly AS (
    SELECT product, {MONTH} AS month, {ROUNDED_MEAN} AS mean FROM {SACK_QUOTES} GROUP BY ALL)
SELECT a.product AS leader, b.product AS follower,
       date_diff('month', a.month, b.month)::INT AS lag_months, count(*) AS n_months,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean)
            THEN corr(a.mean, b.mean) END AS correlation
FROM monthly AS a JOIN monthly AS b
  ON a.product <> b.product AND date_diff('month', a.month, b.month) BETWEEN 0 AND 2
GROUP BY ALL HAVING count(*) >= 12"""

MACRO_REGION_GAP = f"""
SELECT *, avg_price / national_avg_price AS price_ratio
FROM (SELECT product, month, macro_region, count(*) AS n_quotes, avg(price) AS avg_price,
             any_value(national) AS national_avg_price
      FROM (SELECT *, {MONTH} AS month, avg(price) OVER (PARTITION BY product, {MONTH}) AS national
            FROM {SACK_QUOTES} JOIN state_codes ON state = {extract_state("region")})
      GROUP BY ALL)"""

ARBITRAGE_SPREAD = f"""
SELECT *, {percent_change("high_price", "low_price")} AS spread_pct
FROM (SELECT product, ref_date, count(*) AS n_regions,
             first(region ORDER BY mean, region) AS low_region, min(mean) AS low_price,
             first(region ORDER BY mean DESC, region) AS high_region, max(mean) AS high_price
      FROM (SELECT product, ref_date, region, {ROUNDED_MEAN} AS mean
            FROM {LOCATED_SACK_QUOTES} GROUP BY ALL)
      GROUP BY ALL HAVING count(*) >= 2)"""

SOY_CORN_RATIO = f"""
SELECT id, soy.region, ref_date, price AS soy_price, corn_date, corn_price,
       price / corn_price AS price_ratio
FROM (FROM {LOCATED_SACK_QUOTES} WHERE product = 'soja') AS soy
LEFT JOIN (SELECT region, ref_date AS corn_date, avg(price) AS corn_price
           FROM {LOCATED_SACK_QUOTES} WHERE product = 'milho' GROUP BY ALL) AS corn
  ON corn.region = soy.region AND corn_date BETWEEN ref_date - 30 AND ref_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY corn_date DESC) = 1"""

PUBLICATION_GAPS = """
SELECT *, (date_diff('month', last_date, next_date) - 1)::INT AS missing_months
FROM (SELECT product, region, ref_date AS last_date,
             lead(ref_date) OVER (PARTITION BY product, region ORDER BY ref_date) AS next_date
      FROM quotes WHERE region IS NOT NULL AND ref_date IS NOT NULL)
WHERE missing_months > 0"""

PUBLICATION_LAG = f"""
SELECT product, {MONTH} AS month, count(*) AS n_quotes, count(*) FILTER (days < 0) AS n_ahead,
       count(*) FILTER (days > 30) AS n_late, median(days) FILTER (days >= 0) AS median_lag_days,
       (max(days) FILTER (days >= 0))::INT AS max_lag_days
FROM (SELECT *, collected_at::DATE - ref_date AS days FROM quotes)
WHERE days IS NOT NULL GROUP BY ALL"""

REGIONAL_COVERAGE = f"""
SELECT product, state, macro_region, count(id) AS n_quotes, count(DISTINCT region) AS n_regions,
       count(DISTINCT {MONTH}) AS n_months, max(ref_date) AS last_date
FROM (SELECT * FROM (SELECT DISTINCT product FROM quotes), state_codes)
LEFT JOIN (SELECT *, {extract_state("region")} AS state FROM quotes WHERE ref_date IS NOT NULL)
USING (product, state)
GROUP BY ALL"""
