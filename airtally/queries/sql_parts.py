"""Common table expressions (CTEs) shared by the SQL queries, in DuckDB's dialect."""

from airtally.schemas import RECORD_FIELDS
from airtally.sources.exports import MISSING_TOKENS


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if invalid."""
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{number_pattern}') AND isfinite({parsed})"
    return f"CASE WHEN {is_number} THEN {parsed} END"


def round_half_even_sql(expr: str, digits: int) -> str:
    """Build SQL that scales a double, rounds it half to even and scales it back."""
    return f"round_even(({expr})::DOUBLE * {10**digits}, 0) / {10**digits} + 0.0"


def clean_records_sql(table: str) -> str:
    """Build the `classified` (raw rows with an outcome) and `clean` (typed valid rows) CTEs."""
    return f"""
classified AS (
    SELECT *,
           CASE WHEN section IS NULL OR code IS NULL OR substance IS NULL OR value IS NULL
                THEN 'missing_required'
                WHEN amount IS NULL THEN 'bad_value'
                WHEN amount = 9999999999 THEN 'sentinel'
                WHEN substance IN ('CD', 'ND') THEN 'excluded_substance'
                ELSE 'clean' END AS outcome
    FROM (SELECT *, {parse_number_sql("replace(value, ',', '.')")} AS amount FROM {table})
),
clean AS (
    SELECT * EXCLUDE (amount, outcome)
             REPLACE (try_cast(trunc({parse_number_sql("year")}) AS INTEGER) AS year, amount AS value)
    FROM classified
    WHERE outcome = 'clean'
)"""


_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_RECORD_FIELDS_SQL = ", ".join(
    f"fields[{index}] AS {name}" for index, name in enumerate(RECORD_FIELDS, start=1)
)

# `split_lines`: all lines, split into unquoted tokens. `filled_lines`: the non-blank lines.
# `extracted`: the records parsed from them.
EXPORT_RECORDS = f"""
split_lines AS (
    SELECT *, [
        if(t LIKE '"%', replace(t[2:-2], '""', '"'), t)
        FOR t IN regexp_extract_all(unmarked || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS tokens
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS opens_file,
               if(opens_file AND starts_with(line_text, chr(65279)), line_text[2:], line_text)
                   AS unmarked
        FROM emission_lines
    )
),
filled_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM split_lines WHERE trim(unmarked, ' ') <> ''
),
extracted AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS record_no, {_RECORD_FIELDS_SQL}
    FROM (
        SELECT *, [if(t IN ({_MISSING_TOKENS_SQL}), NULL, t) FOR t IN tokens] AS fields
        FROM filled_lines WHERE NOT is_header AND len(tokens) <= 14
    )
)"""

# The four star schema tables that the load builds from `clean`.
LOADED_STAR = """
air_emissions AS (SELECT section, code, substance, value, oktmo_code, year FROM clean),
indicator_codes AS (SELECT DISTINCT code, indicator FROM clean),
substance_types AS (
    SELECT substance, source_type
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY substance ORDER BY record_no) = 1
),
location_codes AS (
    SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean
)"""


def report_view_sql(
    cte_name: str, facts: str, indicators: str, substances: str, locations: str
) -> str:
    """Build the report view CTE from four star schema tables; `exact` is the value as a decimal."""
    return f"""
{cte_name} AS (
    SELECT f.*, i.indicator, l.region, l.municipal_district, l.municipal_formation,
           coalesce(n.names[1], f.substance) AS substance_name,
           CASE WHEN len(n.names) > 1
                THEN f.substance || ' (' || array_to_string(n.names, ', ') || ')'
                ELSE coalesce(n.names[1], f.substance) END AS substance_display,
           f.value::DECIMAL(28, 6) AS exact
    FROM {facts} f
    LEFT JOIN {indicators} i ON i.code = f.code
    LEFT JOIN {locations} l ON l.oktmo_code = f.oktmo_code
    LEFT JOIN (
        SELECT substance, list_sort(list(DISTINCT source_type)) AS names
        FROM {substances}
        WHERE source_type <> ''
        GROUP BY substance
    ) n ON n.substance = f.substance
    WHERE f.value > 0 AND isfinite(f.value)
)"""


REPORT_VIEW = report_view_sql(
    "report_view",
    "stored_emissions",
    "stored_indicators",
    "stored_substances",
    "stored_locations",
)
LOADED_VIEW = report_view_sql(
    "loaded_view",
    "air_emissions",
    "indicator_codes",
    "substance_types",
    "location_codes",
)

# `positive`: stored facts with a positive, finite value. `dated`: those with a territory and year.
POSITIVE_FACTS = """
positive AS (
    SELECT *, value::DECIMAL(28, 6) AS exact
    FROM stored_emissions
    WHERE value > 0 AND isfinite(value)
),
dated AS (SELECT * FROM positive WHERE oktmo_code IS NOT NULL AND year IS NOT NULL)"""

# The rows of `report_view` that match each saved selection.
SELECTED = """
selected AS (
    SELECT s.selection_id,
           s.level = 'region' AS by_region,
           coalesce(len(list_distinct(s.years)), 0) > 1 AS several_years,
           coalesce(len(s.codes), 0) > 0 AS with_codes,
           v.*
    FROM report_selections s
    JOIN report_view v
      ON (coalesce(s.section, '') = '' OR s.section = v.section)
     AND (coalesce(len(s.years), 0) = 0 OR list_contains(s.years, v.year))
     AND (coalesce(len(s.regions), 0) = 0 OR list_contains(s.regions, v.region))
     AND (coalesce(len(s.substances), 0) = 0 OR list_contains(s.substances, v.substance))
     AND (coalesce(len(s.codes), 0) = 0 OR list_contains(s.codes, v.code))
)"""

SUBSTANCE_LABELS = """
substance_labels AS (
    SELECT substance, len(names)::INTEGER AS name_count,
           CASE len(names) WHEN 1 THEN names[1]
                WHEN 2 THEN substance || ' (' || names[1] || ', ' || names[2] || ')'
                ELSE substance || ' (' || names[1] || ', ' || names[2] || '...)' END AS label
    FROM (
        SELECT substance, list(source_type ORDER BY uses DESC, source_type) AS names
        FROM (
            SELECT substance, source_type, count(*) AS uses
            FROM stored_substances
            WHERE source_type <> ''
            GROUP BY ALL
        )
        GROUP BY substance
    )
)"""

TERRITORY_REGIONS = """
territory_regions AS (
    SELECT oktmo_code, min(region) AS region FROM stored_locations GROUP BY oktmo_code
)"""

# `winners`: clean late-arriving records, deduplicated to the latest per measurement key.
LATEST_FILINGS = f"""{clean_records_sql("late_records")},
winners AS (
    SELECT section, code, substance, value, oktmo_code, year, record_id
    FROM clean
    WHERE oktmo_code IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY section, code, substance, oktmo_code, year
        ORDER BY filed_at DESC NULLS LAST, record_id DESC
    ) = 1
)"""
