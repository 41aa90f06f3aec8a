"""Expected results of the warehouse queries, expressed in DuckDB SQL.

New ids may be any unused numbers, so the three queries for inserted rows omit ``id``.
"""

from farmgate.queries.shared_sql import (
    LATEST_BATCH,
    LOADABLE_LINES,
    MONTH,
    NATURAL_KEY,
    TRIMMED_LINES,
    extract_place,
    extract_state,
    summary,
)

_PLACE = f"{extract_place('region')} AS name, {extract_state('region')} AS state"
_STORABLE = "product IS NOT NULL AND price IS NOT NULL"

_DISTINCT_FACTS = f"""(
    SELECT DISTINCT product, {_PLACE}, ref_date, price
    FROM {LATEST_BATCH} WHERE {_STORABLE} AND ref_date IS NOT NULL)"""

INSERTED_QUOTES = f"""
SELECT {NATURAL_KEY}, coalesce(unit, 'saca') AS unit, collected_at
FROM {LATEST_BATCH} AS line
WHERE {_STORABLE} AND NOT EXISTS (
    FROM quotes AS stored
    WHERE stored.product = line.product AND stored.region IS NOT DISTINCT FROM line.region
      AND stored.ref_date IS NOT DISTINCT FROM line.ref_date AND stored.price = line.price)
QUALIFY row_number() OVER (PARTITION BY {NATURAL_KEY} ORDER BY line_id) = 1"""

MERGED_COMMODITIES = f"""
SELECT name, unit, false AS is_new FROM dim_commodity
UNION ALL
SELECT product, min(coalesce(unit, 'saca')), true FROM {LATEST_BATCH}
WHERE product IS NOT NULL AND product NOT IN (SELECT name FROM dim_commodity) GROUP BY product"""

MERGED_REGIONS = f"""
SELECT name, state, macro_region, false AS is_new FROM dim_region
UNION ALL
SELECT *, NULL, true FROM (
    SELECT {_PLACE} FROM {LATEST_BATCH} WHERE region IS NOT NULL
    EXCEPT SELECT name, state FROM dim_region)"""

SPLIT_REGIONS = f"SELECT DISTINCT region, {_PLACE} FROM quotes WHERE region IS NOT NULL"

REBUILT_FACTS = f"""
SELECT (SELECT min(id) FROM dim_commodity AS c WHERE c.name = fact.product) AS commodity_id,
       (SELECT min(id) FROM dim_region AS r
        WHERE r.name = fact.name AND r.state IS NOT DISTINCT FROM fact.state) AS region_id,
       ref_date, price
FROM {_DISTINCT_FACTS} AS fact WHERE product IN (SELECT name FROM dim_commodity)"""

LOAD_TOTALS = f"""
SELECT 'quotes' AS table_name, count(*) FILTER (is_new) AS rows_written, count(*) AS rows_after,
       sum(price) AS price_total
FROM (SELECT price, false AS is_new FROM quotes
      UNION ALL SELECT price, true FROM ({INSERTED_QUOTES}))
UNION ALL
SELECT 'dim_commodity', count(*) FILTER (is_new), count(*), NULL FROM ({MERGED_COMMODITIES})
UNION ALL
SELECT 'dim_region', count(*) FILTER (is_new), count(*), NULL FROM ({MERGED_REGIONS})
UNION ALL
SELECT 'fact_price', count(*), count(*), sum(price) FROM {_DISTINCT_FACTS}
UNION ALL
SELECT 'summary', count(*), count(*), sum(avg_price) FROM ({summary(LATEST_BATCH)})"""


def _count_new_keys(key: str, condition: str, existing_keys_sql: str) -> str:
    return f"""(
    SELECT count(*) FROM (
        SELECT {key} FROM lines WHERE snapshot_name = this.snapshot_name AND {condition}
        EXCEPT SELECT {key} FROM lines WHERE snapshot_name < this.snapshot_name
        EXCEPT {existing_keys_sql}))"""


LOAD_AUDIT = f"""
WITH lines AS MATERIALIZED (SELECT *, {_PLACE} FROM {LOADABLE_LINES})
SELECT snapshot_name,
       {_count_new_keys(NATURAL_KEY, _STORABLE, f"SELECT {NATURAL_KEY} FROM quotes")}
           AS quotes_added,
       {_count_new_keys("product", "product IS NOT NULL", "SELECT name FROM dim_commodity")}
           AS products_added,
       {_count_new_keys("name, state", "name IS NOT NULL", "SELECT name, state FROM dim_region")}
           AS regions_added,
       (SELECT count(DISTINCT (product, name, state, ref_date, price)) FROM lines
        WHERE snapshot_name = this.snapshot_name AND {_STORABLE} AND ref_date IS NOT NULL)
           AS fact_rows
FROM (SELECT DISTINCT snapshot_name FROM snapshot_rows) AS this"""

PRODUCTS_AFTER_EACH_LOAD = f"""
WITH lines AS MATERIALIZED (SELECT *, {_PLACE} FROM {LOADABLE_LINES}),
loads AS (SELECT DISTINCT snapshot_name AS load FROM snapshot_rows),
products AS (
    SELECT load, name AS product FROM loads, dim_commodity
    UNION SELECT load, product FROM loads, lines
    WHERE snapshot_name <= load AND product IS NOT NULL),
history AS (
    SELECT load, product, count(*) AS n_quotes FROM (
        SELECT load, {NATURAL_KEY} FROM loads, lines WHERE snapshot_name <= load AND {_STORABLE}
        EXCEPT SELECT load, {NATURAL_KEY} FROM loads, quotes
        UNION ALL SELECT load, {NATURAL_KEY} FROM loads, quotes) GROUP BY ALL),
facts AS (
    SELECT load, product, count(*) AS n_facts, sum(price) AS fact_total,
           count(DISTINCT state) AS n_states
    FROM (SELECT DISTINCT snapshot_name AS load, product, name, state, ref_date, price
          FROM lines WHERE {_STORABLE} AND ref_date IS NOT NULL) GROUP BY ALL),
summary AS (
    SELECT snapshot_name AS load, product, count(DISTINCT region) AS n_summary_rows
    FROM lines WHERE {_STORABLE} GROUP BY ALL)
SELECT load AS snapshot_name, product, coalesce(n_quotes, 0) AS n_quotes,
       coalesce(n_facts, 0) AS n_facts, fact_total, coalesce(n_states, 0) AS n_states,
       coalesce(n_summary_rows, 0) AS n_summary_rows
FROM products LEFT JOIN history USING (load, product) LEFT JOIN facts USING (load, product)
LEFT JOIN summary USING (load, product)"""

LINE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT line_id, snapshot_name, unnest([
        if(product IS NULL, 'product_missing', NULL),
        if(price IS NULL, 'price_missing', NULL),
        if(ref_date IS NULL, 'date_missing', NULL),
        if(length(product) > 100, 'product_too_long', NULL),
        if(length(region) > 150, 'region_too_long', NULL),
        if(length(unit) > 30, 'unit_too_long', NULL),
        if(nth > 1, 'key_repeated', NULL)]) AS violation
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_name, {NATURAL_KEY} ORDER BY line_id)
                    AS nth
          FROM {TRIMMED_LINES}))
WHERE violation IS NOT NULL"""

FACT_VIOLATIONS = """
SELECT id, violation, count(*) AS n_rows FROM (
    SELECT id, unnest([
        if(same_id > 1, 'id_repeated', NULL),
        if(commodity_id IS NULL, 'commodity_missing', NULL),
        if(ref_date IS NULL, 'date_missing', NULL),
        if(price IS NULL, 'price_missing', NULL),
        if(commodity_id IS NOT NULL AND NOT has_commodity, 'commodity_unknown', NULL),
        if(region_id IS NOT NULL AND NOT has_region, 'region_unknown', NULL),
        if(length(source) > 50, 'source_too_long', NULL),
        if(same_key > 1 AND commodity_id IS NOT NULL AND region_id IS NOT NULL
           AND ref_date IS NOT NULL AND price IS NOT NULL, 'key_repeated', NULL)]) AS violation
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id,
                 count(*) OVER (PARTITION BY commodity_id, region_id, ref_date, price) AS same_key,
                 commodity_id IN (SELECT id FROM dim_commodity) AS has_commodity,
                 region_id IN (SELECT id FROM dim_region) AS has_region
          FROM staged_facts))
WHERE violation IS NOT NULL GROUP BY ALL"""

RETIRED_REGIONS = """
SELECT id AS retired_id, kept_id, name, state,
       (SELECT count(*) FROM staged_facts WHERE region_id = twin.id) AS n_facts_moved
FROM (SELECT *, min(id) OVER (PARTITION BY name, state) AS kept_id FROM dim_region) AS twin
WHERE id <> kept_id"""

PRICE_ROLLUP = """
SELECT product, ref_year,
       ['state', 'macro_region', NULL, 'country'][grouping(macro_region, state) + 1] AS scope,
       macro_region, state, count(*) AS n_facts, avg(price) AS avg_price,
       sum(volume) FILTER (volume > 0) AS total_volume,
       sum(price::DOUBLE * volume) FILTER (volume > 0) / total_volume AS weighted_price
FROM (SELECT c.name AS product, year(ref_date)::INT AS ref_year, price, volume,
             coalesce(s.macro_region, 'unknown') AS macro_region,
             coalesce(r.state, 'unknown') AS state
      FROM (SELECT DISTINCT * FROM staged_facts WHERE price > 0 AND ref_date IS NOT NULL) AS f
      JOIN dim_commodity AS c ON c.id = f.commodity_id
      LEFT JOIN dim_region AS r ON r.id = f.region_id
      LEFT JOIN state_codes AS s ON s.state = r.state)
GROUP BY product, ref_year, ROLLUP (macro_region, state)"""

PRICE_VS_VOLUME = """
SELECT f.id, c.name AS product, r.name AS region_name, state, volume, price
FROM staged_facts AS f
LEFT JOIN dim_commodity AS c ON c.id = f.commodity_id
LEFT JOIN dim_region AS r ON r.id = f.region_id
WHERE price > 0 AND volume IS NOT NULL"""

SNAPSHOT_CHANGES = f"""
WITH firsts AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_name DESC) AS age FROM snapshot_rows
    QUALIFY row_number() OVER (PARTITION BY snapshot_name, {NATURAL_KEY} ORDER BY line_id) = 1)
SELECT coalesce(n.product, o.product) AS product, coalesce(n.region, o.region) AS region,
       coalesce(n.ref_date, o.ref_date) AS ref_date, coalesce(n.price, o.price) AS price,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.unit AS old_unit, n.unit AS new_unit,
       o.collected_at AS old_collected_at, n.collected_at AS new_collected_at
FROM (FROM firsts WHERE age = 1) AS n FULL JOIN (FROM firsts WHERE age = 2) AS o
  ON n.product IS NOT DISTINCT FROM o.product AND n.region IS NOT DISTINCT FROM o.region
 AND n.ref_date IS NOT DISTINCT FROM o.ref_date AND n.price IS NOT DISTINCT FROM o.price
WHERE o.age IS NULL OR n.age IS NULL
   OR o.unit IS DISTINCT FROM n.unit OR o.collected_at IS DISTINCT FROM n.collected_at"""

LAYER_DRIFT = f"""
WITH snapshot AS (SELECT {NATURAL_KEY} FROM {LATEST_BATCH} WHERE {_STORABLE}),
     history AS (SELECT {NATURAL_KEY} FROM quotes)
SELECT product, {MONTH} AS month, count(*) FILTER (side = 'both') AS n_both,
       count(*) FILTER (side = 'snapshot') AS n_only_snapshot,
       count(*) FILTER (side = 'history') AS n_only_history
FROM (SELECT *, 'both' AS side FROM (FROM snapshot INTERSECT FROM history)
      UNION ALL SELECT *, 'snapshot' FROM (FROM snapshot EXCEPT FROM history)
      UNION ALL SELECT *, 'history' FROM (FROM history EXCEPT FROM snapshot))
GROUP BY ALL"""
