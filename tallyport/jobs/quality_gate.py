"""A quality gate that infers each feed's rules from its earlier uploads and quarantines uploads that violate them.

There are four column rules: ``present``, ``complete`` (no nulls), ``unique`` (no duplicates) and ``numeric``.
A rule is enforced on an upload if at least three, and at least 80%, of the feed's earlier uploads passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)

from tallyport.functions.fingerprints import comparison_key
from tallyport.operators.feeds import (
    UPLOAD_ORDER,
    get_feed_deliveries,
    with_feed_metadata,
)
from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import top_n_per_group, with_running_sums
from tallyport.session import checkpoint
from tallyport.sinks.tables import replace_table
from tallyport.sources.uploads import COLUMN_KEY, Uploads, parse_selected_uploads

_MIN_PASSING_UPLOADS = 3
_FEED_SEQUENCE_KEY = ["feed", "turn"]


def run_quality_gate(
    listing_df: DataFrame, lines_df: DataFrame, output_dir: str
) -> DataFrame:
    """Validate every eligible upload that has lines, and overwrite three tables under ``output_dir``.

    ``released`` holds the lines of passing uploads, ``quarantine`` the lines of failing uploads with their
    ``broken_rules``, and ``rules`` the rules to enforce on each feed's next upload. Returns each upload's
    ``feed``, ``rule_count``, ``broken_rules``, ``verdict`` and the ``line_count`` that was written.
    """
    with parse_selected_uploads(lines_df, get_feed_deliveries(listing_df)) as uploads:
        files_df = with_feed_metadata(
            listing_df, uploads.schemas.facts.select("file_id")
        ).withColumn("files", lit(1))
        files_df = with_running_sums(files_df, ["feed"], UPLOAD_ORDER, ["files"])
        files_df = checkpoint(
            files_df.selectExpr(
                "file_id",
                "feed",
                "files_so_far as turn",
                "files_total + 1 as next_turn",
            )
        )
        passed_df = checkpoint(
            _find_passed_rules(uploads).join(files_df, "file_id").drop("file_id")
        )
    enforced_df = checkpoint(_find_enforced_rules(passed_df))

    checks_df = enforced_df.join(
        passed_df.selectExpr(*_FEED_SEQUENCE_KEY, "rule", "true as is_kept"),
        [*_FEED_SEQUENCE_KEY, "rule"],
        "left",
    )
    per_upload_df = checks_df.groupBy(*_FEED_SEQUENCE_KEY).agg(
        count("*").alias("rule_count"),
        expr("sort_array(collect_list(if(is_kept, null, rule))) as broken_rules"),
    )
    results_df = files_df.join(per_upload_df, _FEED_SEQUENCE_KEY, "left").selectExpr(
        "file_id",
        "feed",
        "coalesce(rule_count, 0) as rule_count",
        "coalesce(broken_rules, array()) as broken_rules",
        "if(size(broken_rules) > 0, 'held', 'released') as verdict",
    )
    result_lookup = Lookup(results_df, ["file_id"])

    flagged_df = result_lookup.attach(
        lines_df.select("file_id", "line_no", "line_text"), ["broken_rules"]
    )
    released_df = replace_table(
        flagged_df.filter("size(broken_rules) = 0").drop("broken_rules"),
        output_dir,
        "released",
    )
    quarantined_df = replace_table(
        flagged_df.filter("size(broken_rules) > 0"), output_dir, "quarantine"
    )
    replace_table(
        enforced_df.filter("turn = next_turn").select("feed", "rule"),
        output_dir,
        "rules",
    )

    written_df = released_df.select("file_id").union(quarantined_df.select("file_id"))
    return result_lookup.facts.join(
        written_df.groupBy("file_id").agg(count("*").alias("line_count")), "file_id"
    )


def _find_passed_rules(uploads: Uploads) -> DataFrame:
    """Return each ``rule`` that a file passes, as ``<rule>:<column_name>``. Duplicate names use the first column."""
    counts_df = (
        uploads.cells(of=uploads.schemas)
        .groupBy(*COLUMN_KEY)
        .agg(
            expr(f"count(distinct {comparison_key('value')}) as distinct_count"),
            count("*").alias("record_count"),
        )
    )
    columns_df = top_n_per_group(
        uploads.columns(), ["file_id", "column_name"], ["ordinal"], 1
    )
    columns_df = columns_df.join(counts_df, list(COLUMN_KEY), "left").fillna(
        0, ["distinct_count", "record_count"]
    )
    conditions = {
        "present": "true",
        "complete": "value_count = record_count",
        "unique": "value_count = distinct_count",
        "numeric": "column_class = 'numeric'",
    }
    rules = (
        when(expr(sql), concat(lit(f"{name}:"), "column_name"))
        for name, sql in conditions.items()
    )
    return columns_df.select(
        "file_id", explode(array_compact(array(*rules))).alias("rule")
    )


def _find_enforced_rules(passed_df: DataFrame) -> DataFrame:
    """Return the rules enforced at each upload sequence number (``turn``), including each feed's next upload.

    Each sequence number requires some number k of earlier passes, so it is enough to check that the k-th passing
    upload came earlier. Each pass maps to one or two sequence numbers, which avoids joining a rule to all of a
    feed's files.
    """
    ranked_df = with_running_sums(
        passed_df.withColumn("keepers", lit(1)), ["feed", "rule"], ["turn"], ["keepers"]
    )
    # The sequence numbers t for which the rank equals ceil(4 / 5 * (t - 1)).
    sequence_numbers = expr(
        "explode(sequence(5 * (keepers_so_far - 1) div 4 + 2, 5 * keepers_so_far div 4 + 1))"
    )
    return (
        ranked_df.filter(col("keepers_so_far") >= _MIN_PASSING_UPLOADS)
        .withColumn("decided", sequence_numbers)
        .filter("turn < decided and decided <= next_turn")
        .selectExpr("feed", "decided as turn", "next_turn", "rule")
    )
