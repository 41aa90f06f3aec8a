"""DuckDB fragments that several of the ``*_sql`` modules use.

They restate the rules plainly and import nothing from the operators, so that a comparison of the
two means something.
"""


def trim_whitespace(text: str) -> str:
    """The text without Unicode white space at its ends."""
    space = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def trim_to_null(text: str) -> str:
    """The trimmed text, or null if it is blank."""
    return f"nullif({trim_whitespace(text)}, '')"


def extract_place(region: str) -> str:
    """The place of a region: what stands before its last separator."""
    before = f"regexp_extract({region}, '(?s)^(.*) - (.*)$', 1)"
    return trim_whitespace(
        f"CASE WHEN contains({region}, ' - ') THEN {before} ELSE {region} END"
    )


def extract_state(region: str) -> str:
    """The state of a region: two characters after its last separator."""
    after = trim_whitespace(f"regexp_extract({region}, '(?s)^(.*) - (.*)$', 2)")
    return f"CASE WHEN contains({region}, ' - ') THEN left({after}, 2) END"


def _divide_to_hundredths(dividend: str, divisor: str) -> str:
    """An integer quotient rounded half away from zero, then read as hundredths."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif(({divisor})::HUGEINT, 0)"
    return f"((sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))::DECIMAL(20,0) * 0.01)"


def percent_change(new: str, old: str) -> str:
    """The change from a positive amount in percent, to two places."""
    percent = _divide_to_hundredths(
        f"({new} - {old})::DECIMAL(30,2) * 1000000", f"{old} * 100"
    )
    return f"{percent}::DECIMAL(18,2)"


ROUNDED_MEAN = (
    _divide_to_hundredths("sum(price) * 100", "count(price)") + "::DECIMAL(12,2)"
)
MONTH = "date_trunc('month', ref_date)::DATE"
NATURAL_KEY = "product, region, ref_date, price"
SACK_QUOTES = (
    "(SELECT * FROM quotes WHERE unit = 'saca' AND price > 0 AND ref_date IS NOT NULL)"
)
LOCATED_SACK_QUOTES = f"(SELECT * FROM {SACK_QUOTES} WHERE region IS NOT NULL)"
POSITIVE_QUOTES = "(SELECT * FROM quotes WHERE price > 0)"

WITHIN_COLUMN_LIMITS = """coalesce(length(product), 0) <= 100 AND coalesce(length(region), 0) <= 150
    AND coalesce(length(unit), 0) <= 30"""
TRIMMED_LINES = f"""(
    SELECT * REPLACE ({trim_to_null("product")} AS product, {trim_to_null("region")} AS region,
                      {trim_to_null("unit")} AS unit)
    FROM snapshot_rows)"""
LOADABLE_LINES = f"(SELECT * FROM {TRIMMED_LINES} WHERE {WITHIN_COLUMN_LIMITS})"
LATEST_BATCH = f"""(
    SELECT * FROM {LOADABLE_LINES}
    WHERE snapshot_name = (SELECT max(snapshot_name) FROM snapshot_rows))"""


def summary(quotes: str) -> str:
    """Mean, extremes and count per product and region."""
    return f"""
    SELECT product, region, {ROUNDED_MEAN} AS avg_price, min(price) AS min_price,
           max(price) AS max_price, count(*) AS n_quotes
    FROM {quotes} WHERE product IS NOT NULL AND region IS NOT NULL AND price IS NOT NULL
    GROUP BY product, region"""


def with_iqr_fences(rows: str, keys: str) -> str:
    """The rows with their group's quartiles and fences. Whole cents are exact as doubles."""
    return f"""(
    SELECT * EXCLUDE (q), q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
           (q[1] - 1.5 * (q[3] - q[1])) / 100 AS lower_fence,
           (q[3] + 1.5 * (q[3] - q[1])) / 100 AS upper_fence,
           (price * 100)::BIGINT BETWEEN q[1] - 1.5 * (q[3] - q[1])
                                     AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM {rows} JOIN (
        SELECT {keys}, quantile_cont((price * 100)::BIGINT, [0.25, 0.5, 0.75]) AS q
        FROM {rows} GROUP BY ALL) USING ({keys}))"""


def box_plot_stats(rows: str, keys: str) -> str:
    """Box statistics per group."""
    return f"""
    SELECT {keys}, count(*) AS n_quotes, q1, median, q3,
           min(price) FILTER (inside) AS whisker_lo, max(price) FILTER (inside) AS whisker_hi,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM {with_iqr_fences(rows, keys)} GROUP BY ALL"""


def histogram(rows: str, n_bins: str) -> str:
    """Counts per product on equal bins over all the rows, by testing each price against edges."""
    return f"""
    WITH points AS (SELECT product, (price * 100)::BIGINT AS cents FROM {rows}),
    span AS (
        SELECT min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
               max(cents) + if(min(cents) = max(cents), 50, 0) AS high, {n_bins} AS n
        FROM points),
    bins AS (
        SELECT bin, n, low * n + (bin - 1) * (high - low) AS lo, low * n + bin * (high - low) AS hi
        FROM span, generate_series(1, n) AS numbers(bin)),
    tally AS (
        SELECT product, bin, count(*) AS found
        FROM points JOIN bins ON cents * n >= lo AND (cents * n < hi OR bin = n) GROUP BY ALL)
    SELECT product, bin::INT AS bin, lo / (100 * n) AS bin_lo, hi / (100 * n) AS bin_hi,
           coalesce(found, 0) AS n_quotes
    FROM (SELECT * FROM (SELECT DISTINCT product FROM points), bins)
    LEFT JOIN tally USING (product, bin)"""
