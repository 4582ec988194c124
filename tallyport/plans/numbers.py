"""Numeric statistics, outliers and distributions of the meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from tallyport.jobs.running_profile import RunningProfile
from tallyport.operators import correlations, distributions, numeric, outliers, sketches
from tallyport.operators.table import for_each_table
from tallyport.operators.trimming import trim_outliers
from tallyport.plans import sql
from tallyport.plans.warehouse import MEASURES, NARROW_EXPORTS
from tallyport.session import new_work_folder
from tallyport.sinks.tables import replace_table
from tallyport.sources.tables import read_table, read_tables

_QUARTILES_SQL = f"{sql.quantile(0.25)} AS q1, {sql.quantile(0.75)} AS q3"


def _read_meter_readings(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "meter_export")


def numeric_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the null count, mean, stddev, range, approximate median, skewness and kurtosis per numeric column."""
    return numeric.numeric_stats(_read_meter_readings(spark, warehouse))


def numeric_mean_stddev(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each numeric column."""
    return numeric.mean_and_stddev(_read_meter_readings(spark, warehouse))


def numeric_skew_kurtosis(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the population skewness and excess kurtosis of each numeric column."""
    return numeric_stats(spark, warehouse).select("column_name", "skew", "kurtosis")


_MOMENTS_SQL = sql.moments(sql.select_numeric_cells("meter_export"), "column_name")
NUMERIC_MEAN_STDDEV_SQL = f"SELECT column_name, mean, stddev FROM {_MOMENTS_SQL}"
NUMERIC_SKEW_KURTOSIS_SQL = f"SELECT column_name, skew, kurtosis FROM {_MOMENTS_SQL}"


def numeric_median(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the approximate median of each numeric column in a single scan."""
    quartiles_df = numeric.quartiles(
        _read_meter_readings(spark, warehouse), accuracy=numeric.DEFAULT_ACCURACY
    )
    return quartiles_df.select("column_name", F.round("median", 1).alias("median"))


def numeric_range(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the minimum and maximum of each numeric column."""
    return numeric.numeric_ranges(_read_meter_readings(spark, warehouse))


NUMERIC_RANGE_SQL = f"SELECT column_name, min, max FROM {_MOMENTS_SQL}"


def exact_quartiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the exact quartiles of each numeric column, for reports that must be deterministic."""
    return numeric.quartiles(_read_meter_readings(spark, warehouse))


EXACT_QUARTILES_SQL = f"""
SELECT column_name, count(*) FILTER (WHERE NOT isnan(value)) AS value_count,
       {sql.quantile(0.25)} AS q1, {sql.quantile(0.5)} AS median, {sql.quantile(0.75)} AS q3
FROM {sql.select_numeric_cells("meter_export")} GROUP BY column_name"""


def iqr_fences(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute approximate quartiles and the resulting IQR outlier fences for each numeric column."""
    return outliers.iqr_fences(_read_meter_readings(spark, warehouse))


def outlier_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the count and range of outliers for each numeric column that has any."""
    return outliers.outlier_summary(_read_meter_readings(spark, warehouse))


def outlier_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the full rows whose ``energy_kwh`` is outside the exact IQR fences."""
    return outliers.outlier_rows(_read_meter_readings(spark, warehouse), "energy_kwh")


OUTLIER_ROWS_SQL = f"FROM meter_export WHERE {sql.IS_ENERGY_OUTLIER}"


def outliers_by_meter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize energy outliers using per-meter IQR fences, since global fences misclassify large and small meters."""
    return outliers.flag_outliers_by_group(
        _read_meter_readings(spark, warehouse), ["meter_id"], "energy_kwh"
    )


OUTLIERS_BY_METER_SQL = f"""
WITH energy AS (SELECT meter_id, energy_kwh AS value FROM meter_export WHERE isfinite(energy_kwh)),
fences AS (SELECT meter_id, {_QUARTILES_SQL}, {sql.FENCES} FROM energy GROUP BY meter_id)
SELECT meter_id, count(*) AS value_count, lower_fence, upper_fence,
       count(*) FILTER (WHERE {sql.IS_OUTLIER}) AS num_outliers,
       min(value) FILTER (WHERE {sql.IS_OUTLIER}) AS min_outlier,
       max(value) FILTER (WHERE {sql.IS_OUTLIER}) AS max_outlier
FROM energy JOIN fences USING (meter_id) GROUP BY ALL"""


def repeated_outlier_trim(spark: SparkSession, warehouse: str) -> DataFrame:
    """Iteratively trim outliers until none remain, and return each measure's final range."""
    return trim_outliers(_read_meter_readings(spark, warehouse), MEASURES)


REPEATED_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT column_name, -1 AS rounds, count(*) AS total, list(value ORDER BY value) AS kept,
           NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence, false AS is_stable
    FROM {sql.unpivot_measures()} WHERE isfinite(value) GROUP BY column_name
    UNION ALL
    SELECT column_name, rounds + 1, total, list_filter(kept, lambda x: x BETWEEN lower_fence AND upper_fence),
           lower_fence, upper_fence, kept[1] >= lower_fence AND kept[-1] <= upper_fence
    FROM (SELECT column_name, rounds, total, kept, kept[ceil(0.25 * len(kept))::BIGINT] AS q1,
                 kept[ceil(0.75 * len(kept))::BIGINT] AS q3, {sql.FENCES}
          FROM passes WHERE NOT is_stable))
SELECT column_name, rounds, len(kept) AS kept_count, total - len(kept) AS removed_count, lower_fence, upper_fence
FROM passes WHERE is_stable"""


def profile_by_site(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile each measure by site to locate the source of missing or anomalous values."""
    return numeric.profile_by_group(
        _read_meter_readings(spark, warehouse), ["site"], MEASURES
    )


PROFILE_BY_SITE_SQL = f"""
SELECT site, column_name, count(*) AS row_count, count(*) - count(raw) AS null_count,
       count(raw) - count(value) AS non_finite_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max, {sql.quantile(0.5)} AS median
FROM (SELECT site, column_name, value AS raw, CASE WHEN isfinite(value) THEN value END AS value
      FROM {sql.unpivot_measures("site")})
GROUP BY site, column_name"""


def numeric_histograms(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute a 20-bin histogram of each numeric column."""
    return distributions.numeric_histograms(_read_meter_readings(spark, warehouse))


NUMERIC_HISTOGRAMS_SQL = f"""
SELECT column_name, bin_no, low + (high - low) * bin_no / 20 AS bin_start,
       low + (high - low) * (bin_no + 1) / 20 AS bin_end, count(*) AS value_count
FROM (SELECT *, CASE WHEN low = high THEN 0 ELSE least(floor((value - low) / (high - low) * 20), 19) END::INT
                AS bin_no
      FROM (SELECT *, min(value) OVER whole AS low, max(value) OVER whole AS high
            FROM {sql.select_numeric_cells("meter_export")} WHERE isfinite(value)
            WINDOW whole AS (PARTITION BY column_name)))
GROUP BY ALL"""


def time_column_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the range and coverage of date and timestamp columns to expose implausible dates and gaps."""
    return for_each_table(
        read_tables(spark, warehouse, *NARROW_EXPORTS), distributions.time_column_stats
    )


TIME_COLUMN_STATS_SQL = sql.for_each_table(
    NARROW_EXPORTS,
    lambda table: f"""
    SELECT column_name, count(is_cell) - count(moment) AS null_count, min(moment) AS earliest, max(moment) AS latest,
           count(DISTINCT moment::DATE) AS distinct_days, greatest(max(step) - 1, 0) AS longest_gap_days
    FROM (SELECT *, moment::DATE - lag(moment::DATE) OVER (PARTITION BY column_name ORDER BY moment) AS step
          FROM (SELECT column_name, is_cell, TRY_CAST(value AS TIMESTAMP) AS moment
                FROM {sql.select_columns_with_cells(table)} WHERE column_type IN ('DATE', 'TIMESTAMP')))
    GROUP BY column_name""",
)


def weekly_distribution_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the week-over-week distribution drift of each measure, based on load date."""
    return distributions.weekly_drift(
        _read_meter_readings(spark, warehouse), "load_date", MEASURES
    )


WEEKLY_DISTRIBUTION_DRIFT_SQL = f"""
WITH weekly AS (
    SELECT column_name, {sql.week_start("load_date")} AS week_start, value
    FROM {sql.unpivot_measures("load_date")} WHERE isfinite(value)),
counted AS (
    SELECT column_name, week_start, sum(is_own) OVER up_to AS own, sum(1 - is_own) OVER up_to AS previous,
           (sum(is_own) OVER whole)::BIGINT AS value_count, (sum(1 - is_own) OVER whole)::BIGINT AS previous_count
    FROM (SELECT *, 1 AS is_own FROM weekly UNION ALL SELECT column_name, week_start + 7, value, 0 FROM weekly)
    WINDOW whole AS (PARTITION BY column_name, week_start), up_to AS (whole ORDER BY value))
SELECT column_name, week_start, value_count, previous_count,
       max(abs(own / value_count - previous / previous_count)) AS distance
FROM counted WHERE value_count > 0 AND previous_count > 0 GROUP BY ALL"""


def incremental_profile_merge(
    spark: SparkSession, warehouse: str, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Build the running profile of the measures by incrementally merging all loads in date order."""
    readings_df = _read_meter_readings(spark, warehouse)
    profile = RunningProfile(
        spark, output or new_work_folder(spark, "running-profile"), MEASURES
    )
    percentiles = [step / increments for step in range(1, increments + 1)]
    load_dates_df = readings_df.select("load_date").distinct()
    for cutoff_date in (
        load_dates_df.agg(percentile_approx("load_date", percentiles)).first()[0] or []
    ):
        profile.merge(readings_df, cutoff_date)
    return profile.read()


INCREMENTAL_PROFILE_MERGE_SQL = f"""
SELECT days.load_date, column_name, {sql.FINITE_AGGREGATES}
FROM (SELECT DISTINCT load_date FROM meter_export) days
JOIN {sql.unpivot_measures("load_date")} loaded ON loaded.load_date <= days.load_date GROUP BY ALL"""


def approx_quartile_rollup(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Store quantile sketches per load and roll them up into approximate daily, weekly and all-time quartiles."""
    daily_df = sketches.build_daily_quantile_sketches(
        _read_meter_readings(spark, warehouse), "load_date", MEASURES
    )
    stored_df = replace_table(
        daily_df, output or new_work_folder(spark, "quartiles"), "daily_sketches"
    )
    return sketches.roll_up_quartiles(stored_df)


def column_correlations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns within the meter and survey exports."""
    tables = read_tables(spark, warehouse, "meter_export", "survey_export")
    return for_each_table(tables, correlations.column_correlations)
