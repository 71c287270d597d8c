"""Queries for year-over-year changes and long-term trends in stored emissions."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import series
from airtally.queries.inputs import section_scope
from airtally.queries.sql_parts import POSITIVE_FACTS, REPORT_VIEW
from airtally.sources.star_store import open_table
from airtally.star import FACTS

# Pair each year in `totals` with the previous available year, per section and substance.
_STEPS = """
steps AS (
    SELECT *, lag(year) OVER (PARTITION BY section, substance ORDER BY year) AS previous_year
    FROM (SELECT DISTINCT section, substance, year FROM totals)
    QUALIFY previous_year IS NOT NULL
)"""


def territory_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the year-over-year change for each territory and substance."""
    return series.territory_year_over_year(open_table(spark, sf_dir, FACTS))


TERRITORY_YEAR_OVER_YEAR_SQL = f"""
WITH {POSITIVE_FACTS},
pairs AS (
    SELECT section, oktmo_code, substance, year, lag(year) OVER series AS previous_year,
           sum(exact)::DOUBLE AS tonnes, lag(sum(exact)::DOUBLE) OVER series AS previous_tonnes
    FROM dated
    GROUP BY section, oktmo_code, substance, year
    WINDOW series AS (PARTITION BY section, oktmo_code, substance ORDER BY year)
)
SELECT *,
       if(previous_tonnes = 0, 0, (tonnes - previous_tonnes) / previous_tonnes * 100) AS change_pct,
       CASE sign(change_pct) WHEN 1 THEN 'Рост' WHEN -1 THEN 'Спад' ELSE 'Без изменений' END
           AS trend
FROM pairs
WHERE previous_year IS NOT NULL
"""


def like_for_like_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Separate yearly change among territories reporting in both years from coverage changes."""
    return series.like_for_like_change(open_table(spark, sf_dir, FACTS))


LIKE_FOR_LIKE_CHANGE_SQL = f"""
WITH {POSITIVE_FACTS},
totals AS (SELECT section, substance, year, oktmo_code, sum(exact) AS t FROM dated GROUP BY ALL),
{_STEPS},
sides AS (
    SELECT s.section, s.substance, s.year, s.previous_year, oktmo_code,
           sum(t) FILTER (totals.year = s.year) AS later,
           sum(t) FILTER (totals.year = s.previous_year) AS earlier
    FROM steps s JOIN totals USING (section, substance)
    WHERE totals.year IN (s.year, s.previous_year)
    GROUP BY ALL
)
SELECT *, (matched_t - matched_previous_t) / nullif(matched_previous_t, 0) * 100 AS change_pct
FROM (
    SELECT section, substance, year, previous_year, count(later + earlier) AS matched_count,
           coalesce(sum(later) FILTER (earlier IS NOT NULL), 0)::DOUBLE AS matched_t,
           coalesce(sum(earlier) FILTER (later IS NOT NULL), 0)::DOUBLE AS matched_previous_t,
           coalesce(sum(later) FILTER (earlier IS NULL), 0)::DOUBLE AS entered_t,
           coalesce(sum(earlier) FILTER (later IS NULL), 0)::DOUBLE AS left_t
    FROM sides
    GROUP BY ALL
)
"""


def largest_regional_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three regions by absolute year-over-year change for each substance."""
    return series.largest_regional_changes(section_scope(spark, sf_dir))


LARGEST_REGIONAL_CHANGES_SQL = f"""
WITH {REPORT_VIEW},
totals AS (
    SELECT section, substance, year, region, sum(exact) AS t
    FROM report_view WHERE year IS NOT NULL GROUP BY ALL
),
{_STEPS},
changes AS (
    SELECT s.section, s.substance, s.year, s.previous_year, region,
           sum(if(totals.year = s.year, t, -t)) AS change
    FROM steps s JOIN totals USING (section, substance)
    WHERE totals.year IN (s.year, s.previous_year) AND region IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (change), change::DOUBLE AS change_t,
       row_number() OVER (
           PARTITION BY section, substance, year ORDER BY abs(change) DESC, region
       )::INTEGER AS driver_rank
FROM changes
WHERE change <> 0
QUALIFY driver_rank <= 3
"""


def regional_trend_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear trend to the annual emissions of each region and substance."""
    return series.regional_trend_fit(section_scope(spark, sf_dir))


REGIONAL_TREND_FIT_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, region, substance, count(*)::INTEGER AS year_count,
       min(year) AS first_year, max(year) AS last_year, avg(t) AS mean_t,
       regr_slope(t, year) AS slope_t, if(min(t) = max(t), NULL, regr_r2(t, year)) AS r_squared
FROM (
    SELECT section, region, substance, year, sum(exact)::DOUBLE AS t
    FROM report_view
    WHERE region IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 3
"""


def reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each territory's missing year ranges, which year-over-year comparisons silently span."""
    return series.reporting_gaps(open_table(spark, sf_dir, FACTS))


REPORTING_GAPS_SQL = """
SELECT section, substance, oktmo_code, earlier + 1 AS first_missing_year,
       year - 1 AS last_missing_year, year - earlier - 1 AS missing_years
FROM (
    SELECT *, lag(year) OVER (PARTITION BY section, substance, oktmo_code ORDER BY year) AS earlier
    FROM stored_emissions
    WHERE oktmo_code IS NOT NULL AND year IS NOT NULL
)
WHERE year - earlier > 1
"""


def series_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find annual values far from their series median, such as kilograms reported as tonnes."""
    return series.series_outliers(open_table(spark, sf_dir, FACTS))


SERIES_OUTLIERS_SQL = f"""
WITH {POSITIVE_FACTS},
yearly AS (
    SELECT section, code, substance, oktmo_code, year, sum(exact) AS total,
           median(sum(exact)::DECIMAL(30, 7)) OVER series AS usual,
           (count(*) OVER series)::INTEGER AS year_count
    FROM dated
    GROUP BY section, code, substance, oktmo_code, year
    WINDOW series AS (PARTITION BY section, code, substance, oktmo_code)
)
SELECT section, code, substance, oktmo_code, year, total::DOUBLE AS tonnes,
       usual::DOUBLE AS median_t, year_count, if(total > usual, 'high', 'low') AS direction
FROM yearly
WHERE year_count >= 5 AND (total > 10 * usual OR 10 * total < usual)
"""
