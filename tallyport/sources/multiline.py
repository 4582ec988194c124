"""Parse standard CSV, where quoted fields may contain line breaks, while splitting each file across tasks.

Whether a line starts a record depends on the parity of all preceding quotes. Each block of lines is
therefore aggregated for both possible parities, a running sum over the blocks determines the actual
parity, and record numbers are then assigned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from tallyport.functions.csv_text import (
    has_odd_quotes,
    is_blank_line,
    is_standard_record,
    standard_fields,
)
from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import with_running_sums
from tallyport.session import checkpoint, get_max_rows_per_task

_BLOCK_KEY = ("file_id", "block")
_RECORD_KEY = ("file_id", "record_no")


def parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, header included: ``record_no``, first ``line_no``, ``well_formed`` and ``fields``.

    A record ends at the first line break where its quotes are balanced. ``fields`` is null for malformed
    records.
    """
    numbered_lines = checkpoint(_assign_record_numbers(lines))
    text = col("line_text")
    starts_in_quotes = col("opens_inside")
    ends_in_quotes = col("ends_inside")
    is_single_line = ~starts_in_quotes & ~ends_in_quotes
    single_line_df = numbered_lines.filter(is_single_line).select(
        *_RECORD_KEY,
        "line_no",
        is_standard_record(text).alias("well_formed"),
        text.alias("record"),
    )

    # An unmatched quote can turn the rest of a file into one record. Validate multiline records line by
    # line, adding quotes to balance each line, and only assemble the records that are well formed.
    fragments = numbered_lines.filter(~is_single_line)
    balanced_text = concat_ws(
        "", when(starts_in_quotes, '"'), text, when(ends_in_quotes, '"')
    )
    validity_df = fragments.groupBy(*_RECORD_KEY).agg(
        F.min("line_no").alias("line_no"),
        (bool_and(is_standard_record(balanced_text)) & bool_or(~ends_in_quotes)).alias(
            "well_formed"
        ),
    )
    validity_lookup = Lookup(validity_df, _RECORD_KEY)
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    multiline_df = (
        validity_lookup.attach(fragments, ["well_formed"])
        .filter("well_formed")
        .groupBy(*_RECORD_KEY, "well_formed")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("record"),
        )
    )

    malformed_df = validity_lookup.facts.filter("not well_formed")
    records = single_line_df.unionByName(multiline_df).unionByName(
        malformed_df, allowMissingColumns=True
    )
    fields = when(col("well_formed"), standard_fields(col("record")))
    return records.select(
        *_RECORD_KEY, "line_no", "well_formed", fields.alias("fields")
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's record number and whether it starts or ends in quotes, dropping blank lines between records."""
    # Line numbers are unique within a file, so they bound both the block size and the number of blocks.
    block_size = get_max_rows_per_task(lines.sparkSession)
    min_line, max_line = (
        line_no or 0
        for line_no in lines.agg(F.min("line_no"), F.max("line_no")).first()
    )

    text = col("line_text")
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_df = lines.withColumns(
        {
            "block": expr(f"line_no div {block_size}"),
            "flips": has_odd_quotes(text).cast("int"),
            "has_content": ~is_blank_line(text),
        }
    ).withColumn("flips_before", F.sum("flips").over(running_window) - col("flips"))

    running_record_count = count_if(_starts_record(col("parity"))).over(running_window)
    return (
        flagged_df.join(
            _compute_block_offsets(flagged_df, (max_line - min_line) // block_size + 2),
            list(_BLOCK_KEY),
        )
        .select(
            "file_id",
            (col("records_before") + running_record_count - 1).alias("record_no"),
            "line_no",
            "line_text",
            "has_content",
            expr("(parity + flips_before) % 2 = 1 as opens_inside"),
            expr("(parity + flips_before + flips) % 2 = 1 as ends_inside"),
        )
        .filter("has_content or opens_inside")
        .drop("has_content")
    )


def _compute_block_offsets(flagged_df: DataFrame, max_blocks: int) -> DataFrame:
    """Compute each block's starting quote ``parity`` and record offset, ``records_before``."""
    blocks = flagged_df.groupBy(*_BLOCK_KEY).agg(
        F.sum("flips").alias("flips"),
        count_if(_starts_record(0)).alias("records_if_even"),
        count_if(_starts_record(1)).alias("records_if_odd"),
    )
    blocks_with_parity = (
        with_running_sums(blocks, ["file_id"], ["block"], ["flips"], max_blocks)
        .withColumn("parity", expr("(flips_so_far - flips) % 2"))
        .withColumn("records", expr("if(parity = 0, records_if_even, records_if_odd)"))
    )
    return with_running_sums(
        blocks_with_parity, ["file_id"], ["block"], ["records"], max_blocks
    ).selectExpr(*_BLOCK_KEY, "parity", "records_so_far - records as records_before")


def _starts_record(block_start_parity: Column | int) -> Column:
    return col("has_content") & ((col("flips_before") + block_start_parity) % 2 == 0)
