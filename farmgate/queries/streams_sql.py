"""DuckDB reference SQL for the streaming sink tables after all input is processed."""

from farmgate.queries.analysis_sql import anomalies
from farmgate.queries.cleaning_sql import RAW_RECORDS, normalized
from farmgate.queries.shared_sql import WITHIN_COLUMN_LIMITS, NATURAL_KEY, summary

# Arrival order determines which record supplies a key's unit and collected_at, so INSERTED_KEYS
# lists the keys that must be inserted and ACCEPTED_RECORDS lists all candidate rows.
ACCEPTED_RECORDS = f"""
SELECT {NATURAL_KEY}, coalesce(unit, 'saca') AS unit, collected_at
FROM {normalized(f"({RAW_RECORDS})")}
WHERE product IS NOT NULL AND price IS NOT NULL AND {WITHIN_COLUMN_LIMITS}"""

INSERTED_KEYS = f"""
SELECT {NATURAL_KEY} FROM ({ACCEPTED_RECORDS}) EXCEPT SELECT {NATURAL_KEY} FROM quotes"""

DISTINCT_QUOTE_SUMMARY = summary(
    f"(SELECT DISTINCT {NATURAL_KEY} FROM {normalized('raw_quotes')})"
)

_INCOMING_QUOTES = (
    "(FROM quotes WHERE collected_at IS NULL OR collected_at >= TIMESTAMP '2024-01-01')"
)
_STORED_QUOTES = "(FROM quotes WHERE collected_at < TIMESTAMP '2024-01-01')"
SIGMA_ALERTS = f"""
SELECT id, {NATURAL_KEY}, anomaly_type, mu / 100 AS baseline_mean, sigma / 100 AS baseline_stddev
FROM {anomalies(_INCOMING_QUOTES, _STORED_QUOTES)}"""

LATEST_PRICES = """
SELECT product, region, id, ref_date, price, unit, collected_at
FROM quotes WHERE region IS NOT NULL AND ref_date IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY product, region
                           ORDER BY ref_date DESC, collected_at DESC NULLS LAST, id DESC) = 1"""
