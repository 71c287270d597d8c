"""The rules that turn raw text records into typed ones. None of them needs a shuffle."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    raise_error,
    when,
)

from airtally.functions.parsing import parse_decimal_comma, parse_year
from airtally.functions.predicates import all_not_null

# The fields that a record must have, the figure filed in place of a withheld measurement, and the
# substance codes that mark an invalid row.
REQUIRED_FIELDS = ("section", "code", "substance", "value")
WITHHELD_VALUE = 9999999999.0
INVALID_SUBSTANCES = ("CD", "ND")

# A record's outcome: the first rule that it breaks, or `CLEAN`.
MISSING_REQUIRED = "missing_required"
BAD_VALUE = "bad_value"
SENTINEL = "sentinel"
EXCLUDED_SUBSTANCE = "excluded_substance"
CLEAN = "clean"


def classify_records(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `amount`, the value as a number, and `outcome`. Works on streams too.

    If `strict`, a complete record whose value is no number fails the action that reads it.
    """
    amount = col("amount")
    complaint = concat(lit("Unparseable value: "), "value")
    outcome = (
        when(~all_not_null(*REQUIRED_FIELDS), MISSING_REQUIRED)
        .when(amount.isNull(), raise_error(complaint) if strict else lit(BAD_VALUE))
        .when(amount == WITHHELD_VALUE, SENTINEL)
        .when(col("substance").isin(*INVALID_SUBSTANCES), EXCLUDED_SUBSTANCE)
        .otherwise(CLEAN)
    )
    # As a plain column, the parse would be copied into every filter on it and repeated per copy.
    parsed_once = explode(array(parse_decimal_comma(col("value"))))
    return raw.withColumn("amount", parsed_once).withColumn("outcome", outcome)


def has_outcome(outcome: str) -> Column:
    """True for classified records with this outcome."""
    return col("outcome") == outcome


def get_typed_records(classified: DataFrame, outcome: str = CLEAN) -> DataFrame:
    """The classified records with one outcome, with `year` and `value` as numbers."""
    numbers = {"year": parse_year(col("year")), "value": col("amount")}
    return (
        classified.where(has_outcome(outcome))
        .withColumns(numbers)
        .drop("amount", "outcome")
    )


def clean_records(
    raw: DataFrame, *, strict: bool = False, report: Observation | str | None = None
) -> DataFrame:
    """Keep the records that break no rule, with `year` and `value` as numbers.

    Zero and negative values, junk years (as null) and repeats all stay, and other columns pass
    unchanged. `report` receives the `stage_counts` from the action that reads the result.
    """
    classified = classify_records(raw, strict=strict)
    if report is not None:
        classified = classified.observe(report, *stage_count_exprs())
    return get_typed_records(classified)


def rejected_records(raw: DataFrame) -> DataFrame:
    """The records that cleaning drops, unchanged, with the `reason`."""
    classified = classify_records(raw).where(~has_outcome(CLEAN))
    return classified.select(*raw.columns, col("outcome").alias("reason"))


def stage_count_exprs() -> list[Column]:
    """Aggregates that count classified records before, between and after the rules."""
    return [
        count("*").alias("raw_rows"),
        count_if(~has_outcome(MISSING_REQUIRED)).alias("complete_rows"),
        count_if(has_outcome(BAD_VALUE)).alias("bad_value_rows"),
        count_if(has_outcome(CLEAN)).alias("clean_rows"),
    ]


def cleaning_profile(fields: DataFrame) -> DataFrame:
    """One row: the `stage_counts`, and the year range and substance count of the clean records."""
    clean_year = when(has_outcome(CLEAN), parse_year(col("year")))
    raw_rows, *later_counts = stage_count_exprs()
    return (
        classify_records(fields)
        .withColumn("year", clean_year)
        .agg(
            raw_rows,
            lit(len(fields.columns)).alias("field_count"),
            *later_counts,
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
            count_distinct(when(has_outcome(CLEAN), col("substance"))).alias(
                "substance_count"
            ),
        )
    )


def check_delivery_acceptance(late: DataFrame) -> DataFrame:
    """For each delivery, whether a strict load would accept it and which record would stop it."""
    bad_value = when(has_outcome(BAD_VALUE), col("value")).alias("bad_value")
    records = (
        classify_records(late).select("delivery_id", "record_id", bad_value).distinct()
    )
    bad_record_id = when(isnotnull("bad_value"), col("record_id"))
    return records.groupBy("delivery_id").agg(
        count("*").alias("record_count"),
        count("bad_value").alias("bad_count"),
        F.min(bad_record_id).alias("first_bad_record_id"),
        min_by("bad_value", bad_record_id).alias("first_bad_value"),
        (count("bad_value") == 0).alias("accepted"),
    )
