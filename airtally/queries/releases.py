"""Queries that clean a raw release and profile it before loading."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from airtally.operators import catalogs, cleaning, headers, profiling
from airtally.plans.quarantine import MALFORMED_LINES, REJECTED_RECORDS
from airtally.queries.inputs import read_clean_release
from airtally.queries.sql_parts import EXPORT_RECORDS, clean_records_sql
from airtally.schemas import MEASUREMENT_KEY, RECORD_FIELDS
from airtally.sources.tables import read_as_stored, read_table
from airtally.sources.warehouse import Warehouse

CLEAN_RELEASE = clean_records_sql("emission_records")


def clean_records(
    spark: SparkSession,
    sf_dir: str,
    *,
    strict: bool = False,
    report: Observation | None = None,
) -> DataFrame:
    """Return typed records that are complete, numeric, non-sentinel and have a valid substance.

    An action on the result reports the row counts before and after filtering to `report`, or to
    Spark's query listeners if it is not given.
    """
    raw_df = read_table(spark, sf_dir, "emission_records")
    return cleaning.clean_records(
        raw_df, strict=strict, report=report or f"cleaning-{uuid.uuid4()}"
    )


CLEAN_RECORDS_SQL = f"WITH {CLEAN_RELEASE} SELECT * FROM clean"


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the records dropped by cleaning and return each with its first failed rule."""
    rejected_df = cleaning.rejected_records(
        read_table(spark, sf_dir, "emission_records")
    )
    quarantined_df = Warehouse.in_scratch(spark, "quarantine").store(
        REJECTED_RECORDS, rejected_df
    )
    return quarantined_df.select("record_no", "reason", *MEASUREMENT_KEY, "value")


REJECTED_RECORDS_SQL = f"""
WITH {CLEAN_RELEASE}
SELECT record_no, outcome AS reason, section, code, substance, oktmo_code, year, value
FROM classified
WHERE outcome <> 'clean'
"""


def malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine export lines that the parser skips or pads, so the provider can fix them."""
    malformed_df = profiling.malformed_lines(
        read_table(spark, sf_dir, "emission_lines")
    )
    return Warehouse.in_scratch(spark, "quarantine").store(
        MALFORMED_LINES, malformed_df
    )


MALFORMED_LINES_SQL = f"""
WITH {EXPORT_RECORDS},
counted AS (
    SELECT *, if(trim(line_text, ' ') = '', 0, len(tokens))::INTEGER AS field_count
    FROM split_lines WHERE NOT opens_file
)
SELECT line_no, file_name,
       CASE WHEN field_count = 0 THEN 'blank'
            WHEN field_count < 14 THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS problem,
       field_count, line_text
FROM counted
WHERE field_count <> 14
"""


def file_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each export file's header names to the fields that the load assigns by position."""
    return headers.header_fields(
        headers.header_lines(read_table(spark, sf_dir, "emission_lines"))
    )


FILE_HEADERS_SQL = f"""
WITH {EXPORT_RECORDS},
named AS (
    SELECT file_name, place::INTEGER AS position, tokens[place] AS header_name,
           {list(RECORD_FIELDS)}[place] AS field_name
    FROM (
        SELECT *, unnest(range(1, greatest(len(tokens), 14) + 1)) AS place
        FROM filled_lines WHERE is_header
    )
)
SELECT named.*, first_file_position
FROM named
LEFT JOIN (
    SELECT header_name, min(position) AS first_file_position
    FROM named WHERE file_name = (SELECT min(file_name) FROM named) GROUP BY ALL
) USING (header_name)
"""


def cleaning_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts per cleaning stage, plus the remaining year range and substance count."""
    raw_df = read_as_stored(spark, sf_dir, "emission_records").drop("record_no")
    return cleaning.cleaning_profile(raw_df)


CLEANING_PROFILE_SQL = f"""
WITH {CLEAN_RELEASE}
SELECT (SELECT count(*) FROM classified) AS raw_rows,
       14 AS field_count,
       (SELECT count(*) FROM classified WHERE outcome <> 'missing_required') AS complete_rows,
       (SELECT count(*) FROM classified WHERE outcome = 'bad_value') AS bad_value_rows,
       count(*) AS clean_rows,
       min(year) AS min_year,
       max(year) AS max_year,
       count(DISTINCT substance) AS substance_count
FROM clean
"""


def strict_value_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each late delivery passes strict validation and report its first bad record."""
    return cleaning.check_delivery_acceptance(read_table(spark, sf_dir, "late_records"))


STRICT_VALUE_GATE_SQL = f"""
WITH {clean_records_sql("(SELECT DISTINCT * FROM late_records)")}
SELECT delivery_id,
       count(*) AS record_count,
       count(*) FILTER (outcome = 'bad_value') AS bad_count,
       min(record_id) FILTER (outcome = 'bad_value') AS first_bad_record_id,
       arg_min(value, record_id) FILTER (outcome = 'bad_value') AS first_bad_value,
       bool_and(outcome <> 'bad_value') AS accepted
FROM classified
GROUP BY delivery_id
"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return null, empty, padded and distinct counts and the maximum length per raw column."""
    return profiling.column_profile(read_table(spark, sf_dir, "emission_records"))


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{column}' AS column_name,
       count(*) FILTER ({column} IS NULL) AS null_count,
       count(*) FILTER ({column} = '') AS empty_count,
       count(*) FILTER ({column} <> trim({column}, ' ')) AS padded_count,
       count(DISTINCT {column}) AS distinct_count,
       max(length({column}))::INTEGER AS max_length
FROM emission_records
""" for column in RECORD_FIELDS)


def substance_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each substance's name variants in the release and flag the one kept on load."""
    return catalogs.substance_name_variants(read_clean_release(spark, sf_dir))


SUBSTANCE_NAME_VARIANTS_SQL = f"""
WITH {CLEAN_RELEASE}
SELECT substance, source_type, count(*) AS row_count,
       row_number() OVER (PARTITION BY substance ORDER BY count(*) DESC, source_type)::INTEGER
           AS position,
       bool_or(record_no IN (SELECT min(record_no) FROM clean GROUP BY substance)) AS is_kept
FROM clean
WHERE source_type <> ''
GROUP BY substance, source_type
"""


def code_indicator_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count release rows per code and description, to help choose a canonical description."""
    return catalogs.count_code_descriptions(read_clean_release(spark, sf_dir))


CODE_INDICATOR_COUNTS_SQL = f"""
WITH {CLEAN_RELEASE}
SELECT code, indicator, count(*) AS row_count FROM clean WHERE code <> '' GROUP BY ALL
"""


def repeated_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate measurements in the release, which are kept on load and summed in reports."""
    return profiling.find_duplicate_measurements(read_clean_release(spark, sf_dir))


REPEATED_MEASUREMENTS_SQL = f"""
WITH {CLEAN_RELEASE}
SELECT section, code, substance, oktmo_code, year,
       count(*) AS row_count, count(DISTINCT value) AS value_count,
       min(record_no) AS first_record_no, min(value) AS min_value, max(value) AS max_value
FROM clean
WHERE oktmo_code IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""


def unit_and_level_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag indicators that mix units or territory levels; both columns are dropped on load."""
    return profiling.profile_units_and_levels(read_clean_release(spark, sf_dir))


UNIT_AND_LEVEL_MIX_SQL = f"""
WITH {CLEAN_RELEASE},
indicators AS (
    SELECT section, code, count(*) AS all_rows,
           count(DISTINCT unit) > 1 AS mixed_units,
           count(DISTINCT location_level) > 1 AS mixed_levels
    FROM clean
    GROUP BY ALL
)
SELECT section, code, unit, location_level, count(*) AS row_count, sum(value) AS value_sum,
       count(*) / min(all_rows) AS row_share, mixed_units, mixed_levels
FROM clean JOIN indicators USING (section, code)
GROUP BY ALL
"""


def unit_corrected_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how much loading kilograms as tonnes overstates each substance's annual total."""
    return profiling.unit_corrected_totals(read_clean_release(spark, sf_dir))


UNIT_CORRECTED_TOTALS_SQL = f"""
WITH {CLEAN_RELEASE}
SELECT section, substance, year,
       count(*) FILTER (spelled IN ('кг', 'kg')) AS kilogram_rows,
       count(*) - count(*) FILTER (spelled IN ('кг', 'kg', 'т', 'тонн', 't')) AS unknown_unit_rows,
       sum(value) AS loaded_t,
       sum(if(spelled IN ('кг', 'kg'), value / 1000, value)) AS corrected_t
FROM (SELECT *, lower(trim(unit, ' ')) AS spelled FROM clean WHERE value > 0)
GROUP BY ALL
"""


def release_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the release against the stored facts to find added, removed and changed measurements."""
    stored_df = read_table(spark, sf_dir, "stored_emissions")
    return profiling.release_diff(stored_df, read_clean_release(spark, sf_dir))


RELEASE_DIFF_SQL = f"""
WITH {CLEAN_RELEASE},
stored AS (
    SELECT struct_pack(section, code, substance, oktmo_code, year) AS key,
           count(*) AS n, sum(value::DECIMAL(28, 6)) AS tonnes
    FROM stored_emissions
    WHERE isfinite(value)
    GROUP BY ALL
),
released AS (
    SELECT struct_pack(section, code, substance, oktmo_code, year) AS key,
           count(*) AS n, sum(value::DECIMAL(28, 6)) AS tonnes
    FROM clean
    GROUP BY ALL
)
SELECT unnest(coalesce(o.key, r.key)),
       CASE WHEN o.n IS NULL THEN 'added' WHEN r.n IS NULL THEN 'removed' ELSE 'changed' END
           AS status,
       coalesce(o.n, 0) AS old_rows, coalesce(r.n, 0) AS new_rows,
       o.tonnes::DOUBLE AS old_tonnes, r.tonnes::DOUBLE AS new_tonnes
FROM stored o FULL JOIN released r ON o.key IS NOT DISTINCT FROM r.key
WHERE o.n IS DISTINCT FROM r.n OR o.tonnes <> r.tonnes
"""
