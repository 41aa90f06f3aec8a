"""Explicit schemas, keys and defaults for every layer. Readers never infer a schema."""

MONEY = "decimal(12,2)"

# Price is part of the key, so two prices for the same product, region and date are distinct quotes.
NATURAL_KEY = ("product", "region", "ref_date", "price")
QUOTE_FIELDS = (*NATURAL_KEY, "unit", "collected_at")
FACT_KEY = ("commodity_id", "region_id", "ref_date", "price")
SERIES_KEY = ("product", "region")

# The sack is the standard trading unit and the default for quotes without a unit.
SACK_UNIT = "saca"
DEFAULT_SOURCE = "BOLETIM"

# Schema of Spark's binaryFile data source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# Crawler output.
STORED_PAGE = (
    "page_id bigint, run_id bigint, page_kind string, url string, http_status int, "
    "content_type string, content binary, fetched_at timestamp_ntz"
)
BULLETIN = (
    "page_id bigint, url string, html string, product string, fetched_at timestamp_ntz"
)

# Raw layer.
RAW_FILE = "file_name string, content string, landed_at timestamp_ntz"
RAW_RECORD = (
    "file_name string, pos bigint, product string, region string, date_text string, "
    "price_number double, price_text string, unit string, collected_at timestamp_ntz"
)
# Optional column on records and snapshots that holds additional fields as a serialized JSON object.
EXTRA = "extra string"
UNREADABLE_FILE = "file_name string, problem string, content binary"

# Processed and curated layers.
QUOTE = (
    f"product string, region string, ref_date date, price {MONEY}, unit string, "
    "collected_at timestamp_ntz"
)
SNAPSHOT_LINE = f"line_id bigint, snapshot_name string, {QUOTE}"
SUMMARY = (
    f"product string, region string, avg_price {MONEY}, min_price {MONEY}, max_price {MONEY}, "
    "n_quotes bigint"
)

# Warehouse.
HISTORY = f"id bigint, {QUOTE}"
DIM_COMMODITY = "id bigint, name string, unit string"
DIM_REGION = "id bigint, name string, state string, macro_region string"
FACT = (
    f"id bigint, commodity_id bigint, region_id bigint, ref_date date, price {MONEY}, "
    "volume decimal(14,2), source string, created_at timestamp_ntz"
)
STATE_CODE = "state string, macro_region string"
