"""Audits for issues that lenient parsing hides: wrong layouts, ragged records, mixed types and duplicate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyport.functions.csv_text import (
    lenient_split,
    count_occurrences,
    remove_quoted_sections,
)
from tallyport.functions.fingerprints import FINGERPRINT, fingerprint
from tallyport.functions.inference import (
    classify_type,
    compatible_type_mask,
    matches_type_pattern,
    narrowest_type,
)
from tallyport.operators.frequencies import most_frequent
from tallyport.scaling.joins import Lookup, filter_by_keys
from tallyport.scaling.ordered import top_n_per_group, with_running_sums
from tallyport.session import checkpoint
from tallyport.sources.uploads import COLUMN_KEY, Uploads

# Common export delimiters, most likely first.
DELIMITERS = (",", ";", "\t", "|")

_LINES_PER_BLOCK = 2**16


def find_non_comma_files(uploads: Uploads) -> DataFrame:
    """Find files that are not comma-delimited, and whose reports therefore describe the wrong columns.

    A delimiter is plausible if it splits most of a file's lines into the same ``field_count``. The plausible
    delimiter with the most fields is selected. Only counts per delimiter and field count are shuffled.
    """
    candidates = posexplode(lit(list(DELIMITERS))).alias("preference", "delimiter")
    field_count = count_occurrences(col("bare_text"), col("delimiter")) + 1
    plausible_delimiters = (
        uploads.content_lines()
        .select("file_id", remove_quoted_sections(col("line_text")).alias("bare_text"))
        .select("*", candidates)
        .groupBy("file_id", "preference", "delimiter", field_count.alias("field_count"))
        .agg(count("*").alias("agreeing_lines"))
        .withColumn(
            "tallied", F.sum("agreeing_lines").over(Window.partitionBy("file_id"))
        )
        .withColumn("line_count", expr(f"tallied div {len(DELIMITERS)}"))
        .filter("field_count > 1 and 2 * agreeing_lines > line_count")
    )
    best = top_n_per_group(
        plausible_delimiters, ["file_id"], [desc("field_count"), "preference"], 1
    )
    return best.filter("delimiter != ','").select(
        "file_id", "delimiter", "field_count", "agreeing_lines", "line_count"
    )


def find_headerless_files(uploads: Uploads) -> DataFrame:
    """Find files whose header looks like data, which means a lost record and meaningless column names.

    A file is flagged if most of its non-text ``typed_columns`` have ``value_like_names``, such as a numeric or
    date name on a column of that class. A real header of years over numeric columns is a false positive.
    """
    header_class = classify_type(narrowest_type(col("name_types")))
    return (
        uploads.columns()
        .withColumn("name_types", compatible_type_mask(col("column_name")))
        .filter("column_class != 'text'")
        .groupBy("file_id")
        .agg(
            count("*").alias("typed_columns"),
            count_if(header_class == col("column_class")).alias("value_like_names"),
        )
        .filter("2 * value_like_names > typed_columns")
    )


def find_ragged_records(uploads: Uploads) -> DataFrame:
    """Return records whose field count differs from the header's, with their raw text."""
    return (
        uploads.record_lines("width")
        .select(
            "file_id",
            "line_no",
            col("width").alias("expected_fields"),
            size(lenient_split(col("line_text"))).alias("found_fields"),
            "line_text",
        )
        .filter("found_fields != expected_fields")
    )


def find_mostly_numeric_columns(uploads: Uploads) -> DataFrame:
    """Find mostly numeric columns that are inferred as text because of a few non-numeric values, such as NA.

    Reuses the counts from type inference, so only files with such a column are parsed again.
    """
    columns = uploads.columns().withColumn(
        "blocker_count", expr("value_count - number_count")
    )
    mostly_numeric = Lookup(
        columns.filter("blocker_count > 0 and blocker_count < number_count"), COLUMN_KEY
    )
    affected = uploads.schemas.with_facts(
        uploads.schemas.facts.join(mostly_numeric.facts, "file_id", "left_semi")
    )

    non_numeric_stats = (
        mostly_numeric.matching(
            uploads.cells(of=affected).filter(
                ~matches_type_pattern(col("value"), "double")
            )
        )
        .groupBy(*COLUMN_KEY, "value")
        .agg(count("*").alias("value_count"), F.min("line_no").alias("line_no"))
        .groupBy(*COLUMN_KEY)
        .agg(
            most_frequent().alias("top_blocker"),
            F.min("line_no").alias("first_line_no"),
        )
    )
    return mostly_numeric.facts.join(non_numeric_stats, list(COLUMN_KEY)).select(
        *COLUMN_KEY,
        "column_name",
        "value_count",
        "blocker_count",
        "top_blocker",
        "first_line_no",
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with identical lines in the same order, with their ``group_id``, ``copies`` and ``line_count``.

    An order-independent checksum rules out nearly all files without shuffling lines. The remaining candidates are
    fingerprinted per block of lines and then per file, so no task ever has to collect an entire file.
    """
    checksums = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        F.sum(xxhash64("line_text").cast("decimal(28,0)")).alias("checksum"),
    )
    candidates = _find_shared_signatures(checksums, ["line_count", "checksum"])

    line_fingerprints = filter_by_keys(lines, candidates, ["file_id"]).select(
        "file_id", "line_no", fingerprint("line_text"), lit(1).alias("lines")
    )
    numbered_lines = with_running_sums(
        line_fingerprints, ["file_id"], ["line_no"], ["lines"]
    )
    ordered_hashes = sort_array(
        collect_list(struct("lines_so_far", F.hex(FINGERPRINT).alias("text")))
    )
    digest_aggs = [
        fingerprint(array_join(ordered_hashes["text"], "")),
        F.max("lines_so_far").alias("lines_so_far"),
    ]
    blocks = numbered_lines.groupBy(
        "file_id", expr(f"lines_so_far div {_LINES_PER_BLOCK}")
    ).agg(*digest_aggs)
    digests = (
        blocks.groupBy("file_id")
        .agg(*digest_aggs)
        .withColumnRenamed("lines_so_far", "line_count")
    )
    return _find_shared_signatures(digests, ["line_count", FINGERPRINT]).select(
        "file_id", "group_id", "copies", "line_count"
    )


def _find_shared_signatures(
    files: DataFrame, signature_columns: Sequence[str]
) -> DataFrame:
    """Return files that share a signature, with their group's minimum ``file_id`` and size."""
    files = checkpoint(files)
    groups = files.groupBy(*signature_columns).agg(
        F.min("file_id").alias("group_id"), count("*").alias("copies")
    )
    return Lookup(groups.filter("copies > 1"), signature_columns).attach(files)
