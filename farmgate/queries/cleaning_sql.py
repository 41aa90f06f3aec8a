"""DuckDB reference SQL for the cleaning queries."""

from farmgate.queries.shared_sql import NATURAL_KEY, trim_to_null, trim_whitespace

_NUMERIC_PRICE_TEXT = """if(contains(price_text, ','),
    replace(regexp_replace(price_text, '[^0-9,]', '', 'g'), ',', '.'),
    regexp_replace(price_text, '[^0-9.]', '', 'g'))"""
_PRICE = rf"""CASE
    WHEN price_number IS NOT NULL THEN try_cast(price_number::VARCHAR AS DECIMAL(20,2))
    WHEN regexp_full_match({_NUMERIC_PRICE_TEXT}, '\d+\.?\d*|\.\d+') THEN try_cast({_NUMERIC_PRICE_TEXT} AS DECIMAL(20,2))
    END"""
_DATE = r"""CASE
    WHEN contains(day_text, '0000') THEN NULL
    WHEN day_text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(day_text, '%d/%m/%Y')
    WHEN day_text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(day_text, '%Y-%m-%d')
    WHEN day_text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(day_text, '%d-%m-%Y')
    WHEN day_text SIMILAR TO '\d\d?/\d{4}' THEN try_strptime(day_text, '%m/%Y')
    END::DATE"""
_REGION = f"replace(replace(replace(upper({trim_to_null('region')}), 'Ã£', 'Ã'), 'Ã©', 'É'), 'Ã§', 'Ç')"


def normalized(records: str) -> str:
    """Build SQL that normalizes the product, region, date and price of raw records."""
    return f"""(
    SELECT lower({trim_to_null("product")}) AS product, {_REGION} AS region, {_DATE} AS ref_date,
           try_cast({_PRICE} AS DECIMAL(12,2)) AS price, unit, collected_at, file_name, pos
    FROM (SELECT *, {trim_whitespace("date_text")} AS day_text FROM {records}))"""


def _cleaned(records: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {NATURAL_KEY}) AS n_records
    FROM {normalized(records)} WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {NATURAL_KEY} ORDER BY file_name, pos) = 1"""


def _json_string_field(field: str) -> str:
    return f"CASE WHEN json_type(record, '{field}') = 'VARCHAR' THEN record ->> '{field}' END"


_PARSED_RECORDS = rf"""
WITH files AS (
    SELECT file_name,
           CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END AS records
    FROM raw_files WHERE ends_with(file_name, '.json')),
elements AS (
    SELECT file_name, generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS record
    FROM files WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN records]))
SELECT file_name, pos, {_json_string_field("produto")} AS product, {_json_string_field("regiao")} AS region,
       {_json_string_field("data_referencia")} AS date_text,
       CASE WHEN json_type(record, 'preco') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (record ->> 'preco')::DOUBLE END AS price_number,
       {_json_string_field("preco")} AS price_text, {_json_string_field("unidade")} AS unit,
       CASE WHEN {_json_string_field("data_coleta")}
                 SIMILAR TO '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'
            THEN try_cast(record ->> 'data_coleta' AS TIMESTAMP) END AS collected_at, record
FROM elements"""

RAW_RECORDS = f"SELECT * EXCLUDE (record) FROM ({_PARSED_RECORDS})"

TRANSFORMED_SNAPSHOT = f"""
SELECT {NATURAL_KEY}, unit, collected_at FROM ({_cleaned(f"({RAW_RECORDS})")})"""

EXTRA_FIELDS = f"""
WITH records AS MATERIALIZED ({_PARSED_RECORDS}),
fields AS (
    SELECT file_name, pos, key AS field_name, value,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM records, json_each(record)
    WHERE key NOT IN ('produto', 'regiao', 'data_referencia', 'preco', 'unidade', 'data_coleta')
    QUALIFY id = max(id) OVER (PARTITION BY file_name, pos, key) AND type <> 'NULL')
SELECT {NATURAL_KEY}, field_name, kind AS value_type,
       if(kind = 'string', value ->> '$', NULL) AS text_value,
       if(kind <> 'string', value::VARCHAR, NULL) AS json_value
FROM ({_cleaned("records")}) LEFT JOIN fields USING (file_name, pos)"""

NORMALIZED_PRICES = f"SELECT file_name, pos, price FROM {normalized('raw_quotes')}"

NORMALIZED_DATES = f"SELECT file_name, pos, ref_date FROM {normalized('raw_quotes')}"

STANDARDIZED_NAMES = (
    f"SELECT file_name, pos, product, region FROM {normalized('raw_quotes')}"
)

PRICE_UNITS = """
SELECT file_name, pos,
       CASE WHEN price_text ILIKE '%/sc%' THEN 'saca' WHEN price_text ILIKE '%/kg%' THEN 'kg'
            WHEN price_text ILIKE '%/t%' THEN 'tonelada' ELSE 'saca' END AS text_unit,
       coalesce(unit <> text_unit, false) AS differs
FROM raw_quotes WHERE price_text IS NOT NULL"""

CLEAN_QUOTES = _cleaned("raw_quotes")

CLEANING_AUDIT = f"""
SELECT file_name, count(*) AS n_in, count(*) FILTER (price IS NULL) AS n_no_price,
       count(price) FILTER (nth > 1) AS n_repeated, count(price) FILTER (nth = 1) AS n_kept,
       count(price) FILTER (nth = 1 AND ref_date IS NULL) AS n_kept_undated
FROM (SELECT *, row_number() OVER (PARTITION BY {NATURAL_KEY} ORDER BY file_name, pos) AS nth
      FROM {normalized("raw_quotes")})
GROUP BY file_name"""

USABLE_PRICES = r"""
SELECT file_name, pos, product, region, date_text,
       coalesce(price_number, try_cast(regexp_extract(price_text,
           '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1) AS DOUBLE)) AS price
FROM raw_quotes WHERE isfinite(price) AND price > 0"""

RAW_LINEAGE = f"""
WITH cleaned AS (
    SELECT n.product, n.region, d.ref_date, p.price, file_name, pos, r.region AS raw_region,
           r.date_text, r.price_number, r.price_text
    FROM raw_quotes r JOIN ({STANDARDIZED_NAMES}) n USING (file_name, pos)
    JOIN ({NORMALIZED_DATES}) d USING (file_name, pos)
    JOIN ({NORMALIZED_PRICES}) p USING (file_name, pos))
SELECT id, q.product, q.region, q.ref_date, q.price, count(pos) OVER same AS n_records,
       count(DISTINCT file_name) OVER same AS n_files, file_name, pos, raw_region, date_text,
       price_number, price_text
FROM quotes q LEFT JOIN cleaned c ON q.product = c.product AND q.price = c.price
    AND q.region IS NOT DISTINCT FROM c.region AND q.ref_date IS NOT DISTINCT FROM c.ref_date
WINDOW same AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, pos) = 1"""
