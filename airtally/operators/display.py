"""Display formatting for report tables: sort order and published column headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions.labels import signed_percent_text

# The Russian column headers of the published tables.
DETAIL_HEADERS = {
    "code": "Код показателя",
    "indicator": "Расшифровка кода",
    "substance": "Код вещества",
    "substance_display": "Вещество",
    "tonnes": "Выбросы (т)",
    "kilotonnes": "Выбросы (тыс. т)",
}
CHANGE_HEADERS = {
    "label": "Вещество",
    "year": "Год",
    "change_pct": "Изменение %",
    "tonnes": "Выбросы, т",
    "trend": "Тренд",
}
STATISTICS_HEADERS = {
    "code": "Код показателя",
    "substance_display": "Вещество",
    "sum_t": "Сумма, т",
    "mean_t": "Среднее, т",
    "median_t": "Медиана, т",
    "max_t": "Максимум, т",
}

_DETAIL_SORT_KEYS = ("code", "indicator", "substance", "substance_display", "year")

# Sort keys for the rows within one report.
DISPLAY_ORDER = {
    "annual_series_by_code": ("year", "code", "indicator"),
    "annual_series_by_substance": ("year", "substance_display"),
    "detail_by_district": ("region", "municipal_district", *_DETAIL_SORT_KEYS),
    "detail_by_region": ("region", *_DETAIL_SORT_KEYS),
    "region_totals": ("position",),
    "stats_by_code": ("level", "code"),
    "stats_by_substance": ("level", "substance_display"),
    "top_district_names_by_substance": ("district_rank", "substance_display"),
    "top_districts": ("district_rank",),
    "top_regions_by_substance": ("region_rank", "substance_display"),
    "totals_by_code": ("position",),
    "year_over_year": ("substance", "year"),
}


def in_display_order(name: str, table: DataFrame) -> DataFrame:
    """Sort a report table by report and `DISPLAY_ORDER`, and any other table by all its columns."""
    first_col, *other_cols = table.columns
    order_by = DISPLAY_ORDER.get(name, other_cols)
    return table.orderBy(
        first_col, *(order_by if set(order_by) <= set(other_cols) else other_cols)
    )


def with_display_headers(table: DataFrame) -> DataFrame:
    """Apply the published headers to a detail, change or statistics table. Others are unchanged."""
    headers_by_marker = {
        "kilotonnes": DETAIL_HEADERS,
        "trend": CHANGE_HEADERS,
        "sum_t": STATISTICS_HEADERS,
    }
    for marker_col, headers in headers_by_marker.items():
        if marker_col in table.columns:
            return table.withColumnsRenamed(headers)
    return table


def as_published(name: str, table: DataFrame) -> DataFrame:
    """Sort a table for display, apply its headers and format any `change_pct` as signed text."""
    if "change_pct" in table.columns:
        table = table.withColumn("change_pct", signed_percent_text(col("change_pct")))
    return with_display_headers(in_display_order(name, table))
