"""DuckDB reference SQL for the analysis queries."""

from farmgate.queries.shared_sql import (
    LOCATED_SACK_QUOTES,
    MONTH,
    POSITIVE_QUOTES,
    ROUNDED_MEAN,
    box_plot_stats,
    with_iqr_fences,
    histogram,
    percent_change,
)


def _monthly_change(quotes: str) -> str:
    return f"""
    SELECT *, {percent_change("avg_price", "prev_avg_price")} AS pct_change
    FROM (SELECT *, lag(avg_price) OVER (PARTITION BY product ORDER BY month) AS prev_avg_price
          FROM (SELECT product, {MONTH} AS month, {ROUNDED_MEAN} AS avg_price, count(*) AS n_quotes
                FROM {quotes} WHERE ref_date IS NOT NULL AND price > 0 GROUP BY ALL))
    ORDER BY product, month"""


def _per_sack(price: str, unit: str) -> str:
    return f"""({price})::DECIMAL(24,4) * CASE coalesce(nullif(lower(trim({unit})), ''), 'saca')
        WHEN 'saca' THEN 1.00 WHEN 'kg' THEN 60.00 WHEN 'tonelada' THEN 0.06 END"""


_QUOTES_PER_SACK = f"""(
    SELECT * REPLACE (try_cast({_per_sack("price", "unit")} AS DECIMAL(12,2)) AS price)
    FROM quotes)"""

MONTHLY_CHANGE = _monthly_change("quotes")

MONTHLY_CHANGE_PER_SACK = _monthly_change(_QUOTES_PER_SACK)

PRICE_CORRECTIONS = f"""
WITH slips(cause, factor, other_unit) AS (
    VALUES ('sign', -1.00, NULL), ('decimal_mark', 0.01, NULL), ('decimal_mark', 0.10, NULL),
           ('decimal_mark', 10.00, NULL), ('decimal_mark', 100.00, NULL),
           ('unit', 1.00, 'saca'), ('unit', 1.00, 'kg'), ('unit', 1.00, 'tonelada')),
attempts AS (
    SELECT quotes.*, typical_price, cause,
           try_cast(price * factor AS DECIMAL(12,2)) AS suggested_price,
           coalesce(other_unit, unit) AS suggested_unit,
           {_per_sack("price", "unit")} / typical_price AS before,
           {_per_sack("price * factor", "suggested_unit")} / typical_price AS after
    FROM quotes LEFT JOIN (SELECT product, median(price::DOUBLE) AS typical_price
                           FROM {_QUOTES_PER_SACK} WHERE price > 0 GROUP BY 1) USING (product), slips)
SELECT * EXCLUDE (before, after, fits) REPLACE (
           if(fits, cause, NULL) AS cause, if(fits, suggested_price, NULL) AS suggested_price,
           if(fits, suggested_unit, NULL) AS suggested_unit)
FROM (SELECT *, after BETWEEN 1 / 1.4 AND 1.4 AS fits FROM attempts)
WHERE coalesce(before NOT BETWEEN 1 / 3 AND 3, true)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fits DESC, greatest(after, 1 / after)) = 1"""

TOP_PRODUCTS = f"""
SELECT product, count(*) AS n_quotes, count(DISTINCT region) AS n_regions,
       {ROUNDED_MEAN} AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM quotes WHERE price > 0 AND ref_date >= DATE '2023-12-31'
GROUP BY product ORDER BY n_quotes DESC, product LIMIT 5"""


def anomalies(quotes: str, baseline: str) -> str:
    """Build SQL that selects quotes whose price is negative or a three-sigma outlier.

    Each product's mean and standard deviation come from the positive prices in ``baseline``.
    """
    return f"""(
    SELECT *, CASE WHEN price < 0 THEN 'preco_negativo'
                   WHEN (price * 100)::BIGINT > mu + 3 * sigma THEN 'outlier_acima_3sigma'
                   WHEN (price * 100)::BIGINT < mu - 3 * sigma THEN 'outlier_abaixo_3sigma'
              END AS anomaly_type
    FROM {quotes} JOIN (
        SELECT product, {ROUNDED_MEAN} AS product_mean, avg((price * 100)::BIGINT) AS mu,
               stddev_samp((price * 100)::BIGINT) AS sigma
        FROM {baseline} WHERE price > 0 GROUP BY product) USING (product)
    WHERE anomaly_type IS NOT NULL)"""


SIGMA_ANOMALIES = f"""
SELECT id, product, region, ref_date, price, collected_at, anomaly_type, product_mean,
       (round(sigma)::DECIMAL(18,0) * 0.01)::DECIMAL(12,2) AS product_stddev
FROM {anomalies("quotes", "quotes")} ORDER BY product, ref_date NULLS LAST, id"""

_QUOTES_WITH_FENCES = with_iqr_fences(POSITIVE_QUOTES, "product")

EXPLORATORY_STATISTICS = f"""
SELECT product, count(*) AS n_quotes, avg(price) AS mean_price, median AS median_price,
       stddev_samp(price) AS stddev_price, min(price) AS min_price, max(price) AS max_price,
       lower_fence, upper_fence, count(*) FILTER (NOT inside) AS n_outliers
FROM {_QUOTES_WITH_FENCES} GROUP BY ALL"""

PRICE_DESCRIPTIONS = f"""
SELECT * EXCLUDE (lower_fence, upper_fence, n_outliers) FROM ({EXPLORATORY_STATISTICS})"""

IQR_FENCES = f"SELECT product, lower_fence, upper_fence, n_outliers FROM ({EXPLORATORY_STATISTICS})"

IQR_OUTLIERS = f"""
SELECT id, product, region, ref_date, price, unit, collected_at, lower_fence, upper_fence
FROM {_QUOTES_WITH_FENCES} WHERE NOT inside"""

PRODUCT_BOXES = box_plot_stats(POSITIVE_QUOTES, "product")

_SOY_QUOTES = "(SELECT * FROM quotes WHERE product = 'soja' AND price > 0)"
SOY_HISTOGRAM = f"""
SELECT * EXCLUDE (product), (SELECT avg(price) FROM {_SOY_QUOTES}) AS mean_price,
       (SELECT median(price::DOUBLE) FROM {_SOY_QUOTES}) AS median_price
FROM ({histogram(_SOY_QUOTES, "30")})"""

PRICE_VS_QUOTE_COUNT = """
SELECT product, region, count(*) AS n_quotes, avg(price) AS avg_price
FROM quotes WHERE price > 0 AND region IS NOT NULL GROUP BY ALL"""

TRAILING_ALERTS = f"""
SELECT id, product, region, ref_date, price, if(n * cents > total, 'above', 'below') AS direction,
       n AS n_baseline, total / n / 100 AS baseline_mean,
       sqrt((n * squares - total * total) / n / (n - 1)) / 100 AS baseline_stddev
FROM (SELECT *, count(*) OVER past AS n, sum(cents) OVER past AS total,
             sum(cents * cents) OVER past AS squares
      FROM (SELECT *, (price * 100)::HUGEINT AS cents FROM {LOCATED_SACK_QUOTES})
      WINDOW past AS (PARTITION BY product, region ORDER BY ref_date
                      RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE n >= 10
  AND (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * (n * squares - total * total)"""

CLIPPED_STATISTICS = """
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, product, price FROM quotes WHERE price > 0
    UNION ALL
    SELECT pass + 1, product, price
    FROM (SELECT *, bool_or(is_out) OVER (PARTITION BY product) AS any_out
          FROM (SELECT *, abs(price * 100 - avg(price * 100) OVER (PARTITION BY product))
                          > 3 * stddev_samp(price * 100) OVER (PARTITION BY product) AS is_out
                FROM passes))
    WHERE any_out AND NOT is_out)
SELECT product, pass AS n_rounds, count(*) AS n_kept,
       max(count(*)) OVER (PARTITION BY product) - count(*) AS n_removed,
       avg(price) AS mean_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, max(price) AS max_price
FROM passes GROUP BY product, pass QUALIFY pass = max(pass) OVER (PARTITION BY product)"""
