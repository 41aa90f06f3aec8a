"""DuckDB reference SQL for the two model queries with uniquely defined results."""

from farmgate.queries.shared_sql import LOCATED_SACK_QUOTES, MONTH

ADJUSTED_INDEX = f"""
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, product, region, {MONTH} AS month, ln(avg(price)) AS y,
           0::DOUBLE AS level, 0::DOUBLE AS effect
    FROM {LOCATED_SACK_QUOTES} GROUP BY ALL
    UNION ALL
    SELECT *, avg(y - level) OVER (PARTITION BY product, region)
    FROM (SELECT pass + 1, product, region, month, y,
                 avg(y - effect) OVER (PARTITION BY product, month) AS level
          FROM passes WHERE pass < 10))
SELECT product, month, count(*) AS n_regions, exp(any_value(level)) AS adjusted_price
FROM passes WHERE pass = 10 GROUP BY ALL"""

PRICE_TRENDS = f"""
SELECT product, region, count(*) AS n_quotes, max(ref_date) AS last_date,
       exp(regr_slope(y, x)) AS yearly_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS trend_price
FROM (SELECT *, ln(price::DOUBLE) AS y, (ref_date - DATE '2020-01-01') / 365.25 AS x
      FROM {LOCATED_SACK_QUOTES})
GROUP BY ALL HAVING count(DISTINCT ref_date) >= 12"""
