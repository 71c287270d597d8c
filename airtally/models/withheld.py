"""Imputation of withheld measurements, which are dropped by cleaning and so excluded from totals.

A record is estimated from the most specific `basis` that has any disclosed values:

- `own_series`: the same territory, indicator and substance, weighted towards nearby years;
- `regional_peers`: the other series of that indicator and substance in the region;
- `national_peers`: the same, in all regions;
- `section_peers`: all series of the section.

Peer estimates are the geometric mean of the yearly values, each counted once regardless of its
row count. Values reported in kilograms are converted to tonnes first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from airtally.functions.measures import sum_where
from airtally.functions.parsing import parse_year
from airtally.functions.predicates import is_reportable, all_not_null
from airtally.functions.units import value_in_tonnes
from airtally.models.history import (
    TARGET_KEY,
    time_weighted_mean,
    with_weighted_history,
)
from airtally.operators.cleaning import (
    CLEAN,
    INVALID_SUBSTANCES,
    SENTINEL,
    classify_records,
    has_outcome,
)
from airtally.operators.joins import join_lookup
from airtally.schemas import MEASUREMENT_KEY, SERIES_KEY
from airtally.sources.scratch import materialize

OWN_SERIES = "own_series"
PEER_GROUPS = {
    "regional_peers": ("section", "code", "substance", "region"),
    "national_peers": ("section", "code", "substance"),
    "section_peers": ("section",),
}

_RECORD_COLUMNS = ("record_no", *MEASUREMENT_KEY, "region")


def estimate_withheld_values(raw: DataFrame) -> DataFrame:
    """Return one row per withheld record of a valid substance, with `estimate_t` and its `basis`.

    `basis_figures` counts the yearly values used for an estimate. It is 0, and the estimate is
    null, only if the record's section has no disclosed values.
    """
    return _compute_estimates(_preaggregate_release(raw))


def compute_withheld_share(raw: DataFrame) -> DataFrame:
    """Compute disclosed tonnes and the estimated withheld share per section, substance and year."""
    keys = ["section", "substance", "year"]
    aggregated = _preaggregate_release(raw)
    disclosed = aggregated.where("NOT is_withheld").select(
        *keys, "value", "is_withheld"
    )
    combined = disclosed.union(
        _compute_estimates(aggregated).select(*keys, "estimate_t", lit(True))
    )
    is_withheld = col("is_withheld")
    value = col("value")
    return combined.groupBy(*keys).agg(
        count_if(is_withheld).alias("withheld_records"),
        sum_where(~is_withheld, value).alias("disclosed_t"),
        sum_where(is_withheld, value).alias("estimated_t"),
        try_divide(sum_where(is_withheld, value), F.sum(value)).alias("missing_share"),
    )


def _preaggregate_release(raw: DataFrame) -> DataFrame:
    """Materialize each withheld record and the disclosed sums per key in a single release scan."""
    is_withheld = has_outcome(SENTINEL) & ~col("substance").isin(*INVALID_SUBSTANCES)
    typed = classify_records(raw).withColumns(
        {
            "year": parse_year(col("year")),
            "value": col("amount"),
            "is_withheld": is_withheld,
        }
    )
    return materialize(
        typed.where(is_withheld | (has_outcome(CLEAN) & is_reportable(col("value"))))
        .withColumn("record_no", when(is_withheld, col("record_no")))
        .groupBy("is_withheld", *_RECORD_COLUMNS)
        .agg(F.sum(value_in_tonnes()).alias("value"), count("*").alias("rows")),
        "withheld",
    )


def _compute_estimates(aggregated: DataFrame) -> DataFrame:
    withheld = materialize(
        aggregated.where("is_withheld").select(*_RECORD_COLUMNS), "withheld"
    )
    # Use the mean per row, not the sum: a withheld row represents a single plant within a city.
    disclosed = aggregated.where("NOT is_withheld").select(
        *MEASUREMENT_KEY, "region", log(col("value") / col("rows")).alias("log_tonnes")
    )
    estimates = join_lookup(
        withheld, _estimate_own_series_levels(withheld, disclosed), MEASUREMENT_KEY
    )
    finest_grain, *_ = PEER_GROUPS.values()
    sums = disclosed.groupBy(*finest_grain).agg(
        F.sum("log_tonnes").alias("logs"), count("*").alias("n")
    )
    sums = materialize(sums, "peers")
    for basis, keys in PEER_GROUPS.items():
        peer_estimate = _build_estimate_struct(
            basis, F.sum("logs") / F.sum("n"), F.sum("n")
        )
        estimates = join_lookup(estimates, sums.groupBy(*keys).agg(peer_estimate), keys)

    best_estimate = coalesce(OWN_SERIES, *PEER_GROUPS)
    return estimates.select(
        *_RECORD_COLUMNS,
        exp(best_estimate["level"]).alias("estimate_t"),
        best_estimate["basis"].alias("basis"),
        coalesce(best_estimate["figures"], lit(0)).alias("basis_figures"),
    )


def _estimate_own_series_levels(withheld: DataFrame, disclosed: DataFrame) -> DataFrame:
    """Estimate log tonnes for each withheld key as the time-weighted mean of its own series.

    Both sides have about one row per series and year, so the join stays small for any series.
    """
    targets = (
        withheld.where(all_not_null("year"))
        .select(*MEASUREMENT_KEY)
        .distinct()
        .toDF(*TARGET_KEY)
    )
    # Put the territory first: a sort-merge join is faster with a high-cardinality leading key.
    join_keys = list(reversed(SERIES_KEY))
    observations = disclosed.where(all_not_null("year")).join(
        materialize(targets, "withheld"), join_keys
    )
    return (
        with_weighted_history(observations, lit(True))
        .groupBy(*TARGET_KEY)
        .agg(
            _build_estimate_struct(
                OWN_SERIES, time_weighted_mean(col("evidence")), count("*")
            )
        )
        .withColumnRenamed("target_year", "year")
    )


def _build_estimate_struct(basis: str, level: Column, sample_size: Column) -> Column:
    fields = [
        lit(basis).alias("basis"),
        level.alias("level"),
        sample_size.alias("figures"),
    ]
    return struct(*fields).alias(basis)
