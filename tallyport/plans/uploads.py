"""Queries for bulk parsing, schema inference, profiling and auditing of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import file_audits, files
from tallyport.plans import sql
from tallyport.plans.warehouse import read_uploads
from tallyport.sources.multiline import parse_multiline_records
from tallyport.sources.tables import read_table
from tallyport.sources.uploads import Uploads

_COLUMN_SQL = "file_id, ordinal, column_name"
_NUMBERS_SQL = f"""(
    SELECT {_COLUMN_SQL}, TRY_CAST(value AS DOUBLE) AS value FROM typed_cells WHERE column_class = 'numeric')"""
_FREQUENCIES_SQL = f"""(
    SELECT {_COLUMN_SQL}, value, count(*) AS value_count
    FROM typed_cells WHERE column_class != 'numeric' GROUP BY ALL)"""


def csv_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse the records of each upload, padded or truncated to its header's field count."""
    return Uploads(read_table(spark, warehouse, "file_lines")).records()


CSV_SCAN_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT file_id, line_no, list(value ORDER BY ordinal) AS fields FROM cells GROUP BY ALL"""


def csv_scan_multiline(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse each upload as standard CSV, allowing line breaks in quoted fields."""
    return parse_multiline_records(read_table(spark, warehouse, "file_lines"))


CSV_SCAN_MULTILINE_SQL = r"""
WITH placed AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) % 2 = 0 AS is_outside
    FROM (SELECT *, len(string_split(line_text, '"')) - 1 AS quotes FROM file_lines)),
joined AS (
    SELECT file_id, record_no, min(line_no) AS line_no, string_agg(line_text, chr(10) ORDER BY line_no) AS record
    FROM (SELECT *, (sum(is_outside::INT) OVER (PARTITION BY file_id ORDER BY line_no) - 1)::BIGINT AS record_no
          FROM placed WHERE NOT (is_outside AND trim(line_text, ' ') = ''))
    GROUP BY file_id, record_no)
SELECT file_id, record_no, line_no,
       regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))*') AS well_formed,
       CASE WHEN well_formed THEN list_transform(
           regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) END AS fields
FROM joined"""


def csv_schema_inference(spark: SparkSession, warehouse: str) -> DataFrame:
    """Infer each upload's column names, types and classes from all of its records."""
    return files.file_schemas(read_uploads(spark, warehouse))


CSV_SCHEMA_INFERENCE_SQL = f"WITH {sql.UPLOADS_CTE} FROM file_columns"


def file_summaries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise the shape, duplicate records and missing cells of each upload."""
    return files.file_summaries(read_uploads(spark, warehouse))


FILE_SUMMARIES_SQL = (
    f"WITH {sql.UPLOADS_CTE} SELECT file_id, {sql.SUMMARY_COLUMNS} FROM file_summaries"
)


def file_numeric_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute numeric statistics for each upload using its inferred schema."""
    return files.file_numeric_stats(read_uploads(spark, warehouse))


FILE_NUMERIC_STATS_SQL = (
    f"WITH {sql.UPLOADS_CTE} FROM {sql.moments(_NUMBERS_SQL, _COLUMN_SQL)}"
)


def file_outlier_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise the outliers in each upload using its own IQR fences."""
    return files.file_outlier_summary(read_uploads(spark, warehouse))


FILE_OUTLIER_SUMMARY_SQL = f"""
WITH {sql.UPLOADS_CTE},
fences AS (
    SELECT {_COLUMN_SQL}, {sql.quantile(0.25)} AS q1, {sql.quantile(0.75)} AS q3, {sql.FENCES}
    FROM {_NUMBERS_SQL} GROUP BY {_COLUMN_SQL})
SELECT {_COLUMN_SQL}, q1, q3, count(*) AS num_outliers,
       {sql.round_one_decimal("min(value)")} AS min_outlier, {sql.round_one_decimal("max(value)")} AS max_outlier
FROM {_NUMBERS_SQL} JOIN fences USING ({_COLUMN_SQL})
WHERE q1 IS NOT NULL AND {sql.IS_OUTLIER} GROUP BY {_COLUMN_SQL}, q1, q3"""


def file_text_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute text statistics for each upload using its inferred schema."""
    return files.file_text_stats(read_uploads(spark, warehouse))


FILE_TEXT_STATS_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT {_COLUMN_SQL}, {sql.TEXT_AGGREGATES}
FROM file_columns LEFT JOIN {_FREQUENCIES_SQL} USING ({_COLUMN_SQL})
WHERE column_class = 'text' GROUP BY {_COLUMN_SQL}"""


def file_value_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the five most frequent values of every non-numeric column in each upload."""
    return files.file_value_counts(read_uploads(spark, warehouse))


FILE_VALUE_COUNTS_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT {_COLUMN_SQL},
       (row_number() OVER (PARTITION BY file_id, ordinal ORDER BY {sql.FREQUENCY_ORDER}))::INT AS value_rank,
       value AS value_text, value_count
FROM {_FREQUENCIES_SQL} QUALIFY value_rank <= 5"""


def random_sample_per_file(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sample ten random records per upload, for a more representative preview than its first rows."""
    return files.sample_file_records(read_uploads(spark, warehouse))


def delimiter_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find semicolon-, tab- or pipe-delimited uploads, which are profiled with the wrong columns."""
    return file_audits.find_non_comma_files(read_uploads(spark, warehouse))


DELIMITER_AUDIT_SQL = r"""
WITH tallies AS (
    SELECT file_id, delimiter, preference, line_count, count(*) AS agreeing_lines,
           len(string_split(regexp_replace(line_text, '(?s)"(?:[^"\\]|\\.?)*"?', '', 'g'), delimiter))::INT
               AS field_count
    FROM (SELECT *, count(*) OVER (PARTITION BY file_id) AS line_count, unnest(range(4)) AS preference,
                 unnest([',', ';', chr(9), '|']) AS delimiter
          FROM file_lines WHERE trim(line_text, ' ') != '')
    GROUP BY ALL)
SELECT file_id, delimiter, field_count, agreeing_lines, line_count
FROM tallies WHERE field_count > 1 AND 2 * agreeing_lines > line_count
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY field_count DESC, preference) = 1 AND delimiter != ','"""


def header_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find uploads that appear to lack a header, causing their first record to be read as column names."""
    return file_audits.find_headerless_files(read_uploads(spark, warehouse))


HEADER_AUDIT_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT file_id, count(*) AS typed_columns,
       count(*) FILTER (WHERE if(column_class = 'numeric', {sql.matches_type("column_name", "double")},
                                 {sql.matches_type("column_name", "timestamp")} OR {sql.matches_type("column_name", "boolean")}))
           AS value_like_names
FROM file_columns WHERE column_class != 'text' GROUP BY file_id HAVING 2 * value_like_names > typed_columns"""


def ragged_record_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find records that permissive parsing silently pads or truncates, with their file and line number."""
    return file_audits.find_ragged_records(read_uploads(spark, warehouse))


RAGGED_RECORD_AUDIT_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT file_id, line_no, expected_fields, len(fields)::INT AS found_fields, line_text
FROM records JOIN (SELECT file_id, count(*)::INT AS expected_fields FROM names GROUP BY ALL) USING (file_id)
WHERE found_fields != expected_fields"""


def type_blockers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find columns inferred as text because of a few non-numeric values. These get no numeric statistics."""
    return file_audits.find_mostly_numeric_columns(read_uploads(spark, warehouse))


TYPE_BLOCKERS_SQL = f"""
WITH {sql.UPLOADS_CTE},
counted AS (
    SELECT {_COLUMN_SQL}, value, NOT {sql.matches_type("value", "double")} AS blocks, count(*) AS n,
           min(line_no) AS line_no
    FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT {_COLUMN_SQL}, sum(n)::BIGINT AS value_count, (sum(n) FILTER (WHERE blocks))::BIGINT AS blocker_count,
       first(value ORDER BY n DESC, value) FILTER (WHERE blocks) AS top_blocker,
       min(line_no) FILTER (WHERE blocks) AS first_line_no
FROM counted GROUP BY {_COLUMN_SQL} HAVING 2 * blocker_count < value_count"""


def duplicate_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find uploads with identical content, regardless of file name."""
    return file_audits.find_duplicate_files(read_table(spark, warehouse, "file_lines"))


DUPLICATE_FILES_SQL = """
SELECT file_id, min(file_id) OVER equal AS group_id, count(*) OVER equal AS copies, len(content) AS line_count
FROM (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM file_lines GROUP BY file_id)
WINDOW equal AS (PARTITION BY content) QUALIFY copies > 1"""
