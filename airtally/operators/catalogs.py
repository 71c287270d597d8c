"""Labels, filter options and default values for report selections."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from airtally.functions.labels import code_label, section_key, substance_label_short
from airtally.functions.predicates import is_non_empty
from airtally.operators.ranking import with_position
from airtally.operators.selection import REGION, Selection
from airtally.operators.view import filter_reportable
from airtally.star import Star

log = logging.getLogger(__name__)

DEFAULT_CHOICES = 3

_FACT_FACETS = ("section", "year", "substance", "code")


def count_substance_names(df: DataFrame) -> DataFrame:
    """Count rows per substance and non-empty name."""
    grouped = df.where(is_non_empty("source_type")).groupBy("substance", "source_type")
    return grouped.agg(count("*").alias("row_count"))


def substance_labels(substances: DataFrame) -> DataFrame:
    """Build the filter `label` of each named substance, listing its most frequent names first."""
    by_frequency = sort_array(collect_list(struct(-col("row_count"), "source_type")))
    return (
        count_substance_names(substances)
        .groupBy("substance")
        .agg(
            substance_label_short(col("substance"), by_frequency["source_type"]).alias(
                "label"
            ),
            count("*").cast("int").alias("name_count"),
        )
    )


def substance_catalog(star: Star) -> DataFrame:
    """List every substance that has a name or a fact. Unnamed ones use their code as the label."""
    fact_substances = star.facts.select("substance").distinct()
    all_substances = substance_labels(star.substances).join(
        fact_substances, "substance", "full"
    )
    labelled = all_substances.select(
        "substance",
        coalesce("label", "substance").alias("label"),
        coalesce("name_count", lit(0)).alias("name_count"),
    )
    return with_position(labelled, ["substance"])


def substance_name_variants(clean: DataFrame) -> DataFrame:
    """Rank each substance's name variants by frequency and flag the one that a load keeps."""
    variants = clean.groupBy("substance", "source_type").agg(
        count("*").alias("row_count"), F.min("record_no").alias("first_seen")
    )
    is_kept = col("first_seen") == F.min("first_seen").over(
        Window.partitionBy("substance")
    )
    non_empty = variants.withColumn("is_kept", is_kept).where(
        is_non_empty("source_type")
    )
    ranked = with_position(non_empty, [desc("row_count"), "source_type"], ["substance"])
    return ranked.select("substance", "source_type", "row_count", "position", "is_kept")


def count_code_descriptions(df: DataFrame) -> DataFrame:
    """Count rows per non-empty code and description, including null descriptions."""
    grouped = df.where(is_non_empty("code")).groupBy("code", "indicator")
    return grouped.agg(count("*").alias("row_count"))


def code_description_lists(indicators: DataFrame) -> DataFrame:
    """Return the sorted, distinct, non-null `descriptions` of each non-empty code."""
    descriptions = sort_array(collect_set("indicator")).alias("descriptions")
    return indicators.where(is_non_empty("code")).groupBy("code").agg(descriptions)


def code_catalog(indicators: DataFrame) -> DataFrame:
    """List every stored code with its label and descriptions, even if no fact references it."""
    descriptions = col("descriptions")
    entries = code_description_lists(indicators).select(
        "code",
        code_label(col("code"), descriptions).alias("label"),
        size(descriptions).alias("description_count"),
        when(size(descriptions) > 0, array_join(descriptions, " | ")).alias(
            "descriptions"
        ),
    )
    return with_position(entries, ["code"])


def substance_options(star: Star) -> DataFrame:
    """Return the substances with reportable emissions, ranked by label."""
    return with_position(_labelled_substances(star), ["label", "substance"])


def code_options(star: Star) -> DataFrame:
    """Return the codes with reportable emissions, ranked by label.

    The result is empty, disabling the code filter, if the indicator dimension has no codes.
    """
    return with_position(_labelled_codes(star), ["label", "code"])


def label_lookup(star: Star) -> DataFrame:
    """Map each label to its key, using the greatest key when several share a label."""
    return build_label_lookup(_labelled_substances(star), _labelled_codes(star))


def build_label_lookup(substances: DataFrame, codes: DataFrame) -> DataFrame:
    """Build the `label_lookup` from tables of labelled substance and code options."""
    return (
        substances.select(lit("substance"), "label", "substance")
        .union(codes.select(lit("code"), "label", "code"))
        .toDF("kind", "label", "key")
        .groupBy("kind", "label")
        .agg(
            F.max("key").alias("selected_key"),
            count("*").cast("int").alias("key_count"),
        )
    )


def resolve_labels(star: Star, kind: str, labels: Sequence[str]) -> list[str]:
    """Resolve 'substance' or 'code' labels to their keys. Unknown labels are ignored."""
    return (
        resolve_labels_from_lookup(label_lookup(star), kind, labels) if labels else []
    )


def resolve_labels_from_lookup(
    lookup: DataFrame, kind: str, labels: Sequence[str]
) -> list[str]:
    """Resolve labels like `resolve_labels`, using a precomputed `label_lookup`."""
    matches = lookup.where((col("kind") == kind) & col("label").isin(list(labels)))
    key_by_label = dict(matches.select("label", "selected_key").collect())
    if unknown := [label for label in labels if label not in key_by_label]:
        log.warning("Ignoring unknown %s labels: %s", kind, unknown)
    return [key_by_label[label] for label in labels if label in key_by_label]


def facet_values(star: Star) -> DataFrame:
    """List the full view's sections, years, regions, substances and codes, ranked for display."""
    facet = col("facet")
    value = col("facet_value")
    numeric_year = when(facet == "year", value.try_cast("int"))
    ranked = with_position(_distinct_facets(star), [numeric_year, value], ["facet"])
    return ranked.withColumn(
        "section_key", when(facet == "section", section_key(value))
    )


def default_filter_values(star: Star) -> DataFrame:
    """Return a report's default filters as rows of `parameter` and `choice`.

    These are the first section, the latest year, the region level, and the first available regions
    and substances. Each is chosen independently, so the combination may match no rows.
    """
    facet = col("facet")
    value = col("facet_value")
    labels = substance_labels(star.substances)
    options = (
        _distinct_facets(star)
        .where(facet != "code")
        .join(labels, (facet == "substance") & (value == labels["substance"]), "left")
        .withColumn("label", coalesce("label", value))
    )
    year_desc = when(facet == "year", value.try_cast("int")).desc()
    is_multi_select = facet.isin("region", "substance")
    defaults = (
        with_position(options, [year_desc, "label", value], ["facet"])
        .withColumn("choice", F.max(value).over(Window.partitionBy("facet", "label")))
        .where(col("position") <= when(is_multi_select, DEFAULT_CHOICES).otherwise(1))
        .select(facet.alias("parameter"), "choice")
        .distinct()
        .replace({"region": "regions", "substance": "substances"}, subset="parameter")
    )
    level = defaults.sparkSession.range(1, numPartitions=1).select(
        lit("level"), lit(REGION)
    )
    return defaults.union(level)


def default_selection(star: Star) -> Selection:
    """Collect `default_filter_values` (at most nine rows) into a `Selection`."""
    defaults = defaultdict(list)
    for parameter, choice in sorted(default_filter_values(star).collect()):
        defaults[parameter].append(choice)
    return Selection(
        section=min(defaults["section"], default=None),
        years=tuple(map(int, defaults["year"])),
        level=defaults["level"][0],
        regions=tuple(defaults["regions"]),
        substances=tuple(defaults["substances"]),
    )


def _labelled_substances(star: Star) -> DataFrame:
    fact_substances = filter_reportable(star.facts).select("substance").distinct()
    labelled = fact_substances.join(
        substance_labels(star.substances), "substance", "left"
    )
    return labelled.select("substance", coalesce("label", "substance").alias("label"))


def _labelled_codes(star: Star) -> DataFrame:
    fact_codes = filter_reportable(star.facts).select("code").distinct()
    if star.indicators.where(is_non_empty("code")).isEmpty():
        fact_codes = fact_codes.limit(0)
    joined = fact_codes.join(code_description_lists(star.indicators), "code", "left")
    return joined.select(
        "code", code_label(col("code"), col("descriptions")).alias("label")
    )


def _distinct_facets(star: Star) -> DataFrame:
    """Return the distinct `facet` and `facet_value` pairs.

    The full view is not built, since its joins would only duplicate rows.
    """
    fact_keys = (
        filter_reportable(star.facts)
        .groupingSets([_FACT_FACETS, ["oktmo_code"]], *_FACT_FACETS, "oktmo_code")
        .count()
    )
    regions = star.locations.select("oktmo_code", "region")
    return (
        fact_keys.join(regions, "oktmo_code", "left")
        .withColumn("year", col("year").cast("string"))
        .unpivot([], [*_FACT_FACETS, "region"], "facet", "facet_value")
        .where(isnotnull("facet_value"))
        .distinct()
    )
