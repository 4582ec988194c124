"""Data quality checks across the uploads of each feed and the versions of each path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.jobs.quality_gate import run_quality_gate
from tallyport.operators import feed_outliers, feeds
from tallyport.operators.renames import detect_renamed_columns
from tallyport.plans import sql
from tallyport.plans.warehouse import read_lines, read_uploads
from tallyport.session import new_work_folder
from tallyport.sinks.tables import replace_table
from tallyport.sources.tables import read_table
from tallyport.sources.uploads import Uploads


def _read_listing_and_uploads(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, Uploads]:
    return read_table(spark, warehouse, "landed_files"), read_uploads(spark, warehouse)


def feed_quality_weekly(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write weekly quality metrics for each feed to a dashboard table and return it."""
    weekly_df = feeds.weekly_feed_quality(*_read_listing_and_uploads(spark, warehouse))
    return replace_table(
        weekly_df,
        output or new_work_folder(spark, "feed-quality"),
        "feed_quality_weekly",
    )


FEED_QUALITY_WEEKLY_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}
SELECT feed, {sql.week_start("modified_at")} AS week_start, count(*) AS files,
       sum(s.row_count)::BIGINT AS row_count, sum(s.total_duplicates)::BIGINT AS total_duplicates,
       sum(s.total_missing_cells)::BIGINT AS total_missing_cells,
       {sql.percentage("sum(s.total_duplicates)", "sum(s.row_count)")} AS duplicate_percentage,
       {sql.percentage("sum(s.total_missing_cells)", "sum(s.row_count * column_count)")} AS missing_percentage
FROM feed_files JOIN file_summaries s USING (file_id) GROUP BY feed, week_start"""


def feed_metric_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find uploads whose row count, duplicate percentage or missing percentage is an outlier within their feed."""
    return feed_outliers.find_metric_outliers(
        *_read_listing_and_uploads(spark, warehouse)
    )


FEED_METRIC_OUTLIERS_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE},
metrics AS (
    FROM (SELECT file_id, feed, row_count::DOUBLE AS row_count, duplicate_percentage, missing_percentage
          FROM feed_files JOIN file_summaries USING (file_id))
    UNPIVOT (value FOR metric IN (row_count, duplicate_percentage, missing_percentage)))
SELECT file_id, metric, feed, value AS metric_value, lower_fence, upper_fence
FROM {sql.select_outliers("metrics", "feed, metric")}"""


def feed_unit_shifts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find numeric columns whose magnitude is far from typical for their feed, suggesting a unit change."""
    return feed_outliers.find_unit_shifts(*_read_listing_and_uploads(spark, warehouse))


FEED_UNIT_SHIFTS_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE},
sizes AS (
    SELECT file_id, ordinal, column_name, feed, avg(log10(abs(number))) AS value
    FROM (SELECT *, TRY_CAST(value AS DOUBLE) AS number FROM typed_cells WHERE column_class = 'numeric')
    JOIN feed_files USING (file_id) WHERE isfinite(number) AND number != 0 GROUP BY ALL HAVING count(*) >= 5)
SELECT file_id, ordinal, column_name, feed, 10 ** value AS typical_size, 10 ** median AS usual_size,
       10 ** (value - median) AS factor
FROM {sql.select_outliers("sizes", "feed, column_name")} WHERE abs(value - median) >= log10(8)"""


def feed_delivery_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find unusually long gaps between a feed's uploads, which likely indicate a missed delivery."""
    return feed_outliers.find_delivery_gaps(
        read_table(spark, warehouse, "landed_files")
    )


FEED_DELIVERY_GAPS_SQL = f"""
WITH {sql.LISTING_CTE},
pauses AS (
    SELECT file_id, feed, lag(file_id) OVER in_order AS previous_file_id,
           lag(modified_at) OVER in_order AS quiet_since,
           ((epoch_us(modified_at) - epoch_us(quiet_since)) // 1000000)::DOUBLE AS value
    FROM listing WHERE rejection IS NULL WINDOW in_order AS (PARTITION BY feed ORDER BY modified_at, file_id))
SELECT file_id, feed, previous_file_id, quiet_since, value::BIGINT AS gap_seconds,
       median::BIGINT AS usual_gap_seconds
FROM {sql.select_outliers("pauses", "feed")} WHERE value > 1.5 * median"""


def feed_schema_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive uploads of a feed."""
    return feeds.schema_drift(*_read_listing_and_uploads(spark, warehouse))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE},
types AS (SELECT file_id AS owner, column_name, arg_min(data_type, ordinal) AS kind FROM file_columns GROUP BY ALL),
pairs AS (SELECT file_id, feed, previous_file_id FROM feed_files WHERE previous_file_id IS NOT NULL)
SELECT file_id, column_name, feed, previous_file_id,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END
           AS change_kind,
       old_type, new_type
FROM (SELECT pairs.*, column_name, kind AS old_type FROM pairs JOIN types ON owner = previous_file_id)
FULL JOIN (SELECT pairs.*, column_name, kind AS new_type FROM pairs JOIN types ON owner = file_id)
USING (file_id, feed, previous_file_id, column_name) WHERE old_type IS DISTINCT FROM new_type"""


def feed_column_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile each feed as a single dataset, inferring a common schema for all its files."""
    return feeds.feed_column_profile(*_read_listing_and_uploads(spark, warehouse))


FEED_COLUMN_PROFILE_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}
SELECT feed, column_name, count(DISTINCT file_id) AS files, count(value) AS value_count,
       count(line_no) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       {sql.INFERRED_TYPE} AS data_type
FROM feed_files JOIN names USING (file_id) LEFT JOIN cells USING (file_id, ordinal, column_name)
GROUP BY feed, column_name"""


def resent_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the records in each upload that appeared in an earlier upload of the same feed."""
    return feeds.count_resent_records(*_read_listing_and_uploads(spark, warehouse))


RESENT_RECORDS_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}
SELECT file_id, feed, count(line_text) AS record_count,
       count(line_text) FILTER (WHERE place > first_place) AS resent_count
FROM (SELECT *, min(place) OVER (PARTITION BY feed, line_text) AS first_place
      FROM feed_files LEFT JOIN records USING (file_id))
GROUP BY file_id, feed"""


def overwrite_diff(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the added, removed and unchanged records for each file overwrite."""
    return feeds.overwrite_diff(
        read_table(spark, warehouse, "landed_files"),
        read_table(spark, warehouse, "file_lines"),
    )


OVERWRITE_DIFF_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE},
pairs AS (
    SELECT file_id AS new_id,
           lag(file_id) OVER (PARTITION BY bucket_name, object_key ORDER BY modified_at, file_id) AS old_id
    FROM feed_files QUALIFY old_id IS NOT NULL),
counted AS (
    SELECT new_id, old_id, count(*) FILTER (WHERE file_id = new_id) AS new_copies,
           count(*) FILTER (WHERE file_id = old_id) AS old_copies
    FROM pairs LEFT JOIN records ON file_id IN (new_id, old_id) GROUP BY new_id, old_id, line_text)
SELECT new_id AS file_id, old_id AS previous_file_id, sum(least(new_copies, old_copies))::BIGINT AS kept_count,
       sum(new_copies)::BIGINT - kept_count AS added_count, sum(old_copies)::BIGINT - kept_count AS removed_count
FROM counted GROUP BY new_id, old_id"""


def renamed_column_matching(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect renamed columns within a feed by comparing their values."""
    return detect_renamed_columns(*_read_listing_and_uploads(spark, warehouse))


def upload_quality_gate(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Release uploads that pass the rules inferred from their feed's earlier uploads, and quarantine the rest."""
    listing_df = read_table(spark, warehouse, "landed_files")
    return run_quality_gate(
        listing_df,
        read_lines(spark, warehouse),
        output or new_work_folder(spark, "gate"),
    )


UPLOAD_QUALITY_GATE_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE},
tests AS (
    SELECT file_id, column_name, true AS present, count(value) = count(line_no) AS complete,
           count(value) = count(DISTINCT value) AS "unique", column_class = 'numeric' AS "numeric"
    FROM file_columns LEFT JOIN cells USING (file_id, ordinal, column_name)
    GROUP BY file_id, ordinal, column_name, column_class
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY file_id, column_name)),
kept AS (
    SELECT file_id, feed, place, kind || ':' || column_name AS rule
    FROM (FROM tests UNPIVOT (keeps FOR kind IN (present, complete, "unique", "numeric")))
    JOIN feed_files USING (file_id) WHERE keeps),
binding AS (
    SELECT f.file_id, rule, bool_or(k.place = f.place) AS is_kept, count(*) - is_kept::INT AS keepers
    FROM feed_files f JOIN kept k ON k.feed = f.feed AND k.place <= f.place
    GROUP BY f.file_id, f.place, rule HAVING keepers >= 3 AND 5 * keepers >= 4 * (f.place - 1))
SELECT file_id, feed, count(rule) AS rule_count,
       coalesce(list(rule ORDER BY rule) FILTER (WHERE NOT is_kept), []) AS broken_rules,
       if(len(broken_rules) > 0, 'held', 'released') AS verdict,
       (SELECT count(*) FROM file_lines l WHERE l.file_id = f.file_id) AS line_count
FROM feed_files f LEFT JOIN binding USING (file_id) GROUP BY file_id, feed"""
