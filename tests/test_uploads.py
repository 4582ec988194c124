"""Tests for parsing and comparing uploads: multiline records, duplicate files, sampling and column renames."""

import csv
import datetime as dt
import io
import math
import random
from collections import Counter

from tallyport.operators.feed_outliers import find_delivery_gaps, find_unit_shifts
from tallyport.operators.feeds import count_resent_records
from tallyport.operators.file_audits import (
    find_duplicate_files,
    find_non_comma_files,
    find_headerless_files,
)
from tallyport.operators.files import file_reports, file_summaries, sample_file_records
from tallyport.operators.renames import detect_renamed_columns
from tallyport.sources.multiline import parse_multiline_records
from tallyport.sources.uploads import Uploads
from tests.awkward import HASH_COLLISION_PAIR, START
from tests.support import (
    LINES_SCHEMA,
    LISTING_SCHEMA,
    assert_rows_equal,
    create_df,
    to_line_rows,
    collect_tuples,
)


def create_lines_df(spark, files):
    return create_df(spark, to_line_rows(files), LINES_SCHEMA)


def test_multiline_parser_round_trips_csv_writer_output(any_spark):
    rng = random.Random(9)
    field_values = [
        None,
        "plain",
        "a,b",
        'say "hi"',
        "two\nlines",
        "\n\n",
        '"\n"',
        " \n \n" * 6,
        "back\\",
    ]
    records = [rng.choices(field_values, k=rng.randint(2, 4)) for _ in range(80)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n \n").writerows(records)

    parsed_rows = sorted(
        parse_multiline_records(
            create_lines_df(any_spark, {1: buffer.getvalue()})
        ).collect()
    )
    assert [(row.record_no, row.well_formed, row.fields) for row in parsed_rows] == [
        (record_no, True, fields) for record_no, fields in enumerate(records)
    ]


def test_invalid_quoting_yields_malformed_records_with_null_fields(any_spark):
    # The quoting is intentionally malformed.
    files = {
        1: 'h\n5" nail\n\nplain\n6" nail\nok\n"never closed\n' + "swallowed\n" * 30,
        2: "\n  ",
        3: "other",
    }
    expected = [
        (1, 0, 1, True, ["h"]),
        (1, 1, 4, False, None),
        (1, 2, 16, True, ["ok"]),
        (1, 3, 19, False, None),
    ]
    assert_rows_equal(
        parse_multiline_records(create_lines_df(any_spark, files)),
        [*expected, (3, 0, 1, True, ["other"])],
    )


def test_duplicate_files_match_on_ordered_content_ignoring_line_numbers(any_spark):
    body = [f"row {i % 7} " + "x" * i for i in range(90)]
    swapped = [body[1], body[0], *body[2:]]
    lines_by_file = {
        5: body,
        6: swapped,
        7: [*body, ""],
        8: [""],
        9: [""],
        10: ["", ""],
    }
    rows = to_line_rows(
        {file_id: "\n".join(lines) for file_id, lines in lines_by_file.items()}
    )
    rows += [
        (file_id, i * i * 10**9 - 5, line)
        for file_id in (3, 4)
        for i, line in enumerate(body)
    ]
    expected = [(3, 3, 3, 90), (4, 3, 3, 90), (5, 3, 3, 90), (8, 8, 2, 1), (9, 8, 2, 1)]
    assert_rows_equal(
        find_duplicate_files(create_df(any_spark, rows, LINES_SCHEMA)), expected
    )


def test_lines_with_colliding_hashes_are_not_duplicates(spark):
    lines_df = create_lines_df(
        spark,
        {
            1: f"h\n{HASH_COLLISION_PAIR[0]}",
            2: f"h\n{HASH_COLLISION_PAIR[1]}",
            3: "\n".join(["h", *HASH_COLLISION_PAIR]),
        },
    )
    listing_df = create_df(
        spark,
        [(file_id, "b", f"{file_id}.csv", 1, START) for file_id in (1, 2, 3)],
        LISTING_SCHEMA,
    )
    assert (
        find_duplicate_files(lines_df).count()
        == file_summaries(Uploads(lines_df)).filter("total_duplicates > 0").count()
        == 0
    )
    assert_rows_equal(
        count_resent_records(listing_df, Uploads(lines_df)).select(
            "file_id", "resent_count"
        ),
        [(1, 0), (2, 0), (3, 2)],
    )


def test_delimiter_detection_requires_consistent_splits_outside_quotes(spark):
    files = {
        1: "item;price;note\n\nnail;1,50;\nbolt;2,25;x\nshort;1,00",
        2: 'a\tb\n"x\ty,z"\t2',
        3: 'tags,n\n"a;b;c",1\n"d;e;f",2\n"g;\\"h;i",3',
        4: "note\nplain\na|b|c|d\nplain",
        5: "a,b;c\n1,2;3",
        6: " ",
    }
    assert_rows_equal(
        find_non_comma_files(Uploads(create_lines_df(spark, files))),
        [(1, ";", 3, 3, 4), (2, "\t", 2, 2, 2)],
    )


def test_file_is_headerless_when_first_line_matches_column_types(spark):
    body = "2,Lima,2025-01-02,false,0.5\n3,Rome,2025-01-03,true,"
    first_lines = {
        1: "1,Oslo,2025-01-01,TRUE,",
        2: "id,city,day,active,share",
        3: "id,city,day,active,2024",
    }
    files = {file_id: f"{line}\n{body}" for file_id, line in first_lines.items()} | {
        4: "Oslo\nLima",
        5: "1,2",
    }
    assert_rows_equal(
        find_headerless_files(Uploads(create_lines_df(spark, files))), [(1, 4, 3)]
    )


def test_detects_unit_shift_but_ignores_single_outlier(any_spark):
    def build_csv(prices):
        return "\n".join(
            ["price,pieces", *(f"{price},3" for price in prices), "0,3", "NaN,3", ",3"]
        )

    prices = [0.5, -2, 2, 8, 1, 4] * 3
    files = dict.fromkeys(range(7), build_csv(prices))
    files |= {
        7: build_csv([100 * price for price in prices]),
        8: build_csv([*prices, 1e9]),
        9: build_csv([1e6]),
    }
    files[10] = files[7]
    listing = [
        (
            file_id,
            "b",
            f"{'cents' if file_id == 10 else 'euros'}/{file_id}.csv",
            1,
            START,
        )
        for file_id in files
    ]
    result_df = find_unit_shifts(
        create_df(any_spark, listing, LISTING_SCHEMA),
        Uploads(create_lines_df(any_spark, files)),
    )
    assert_rows_equal(result_df, [(7, 0, "price", "b/euros/", 200.0, 2.0, 100.0)])


def test_detects_delivery_gap_for_empty_upload_but_ignores_minor_delay(any_spark):
    def make_timestamp(day, minutes=0):
        return START + dt.timedelta(days=day, minutes=minutes)

    listing = [
        (
            day,
            "b",
            f"daily/{day}.csv",
            int(day != 9),
            make_timestamp(day, 5 * (day == 3)),
        )
        for day in range(20)
    ]
    listing += [
        (100 + day, "b", f"weekly/{day}.csv", 1, make_timestamp(day))
        for day in range(0, 50, 7)
    ]
    listing += [(200, "b", "once.csv", 1, START)]
    assert_rows_equal(
        find_delivery_gaps(create_df(any_spark, listing, LISTING_SCHEMA)),
        [(10, "b/daily/", 8, make_timestamp(8), 172_800, 86_400)],
    )


def test_record_sampling_is_uniform_deterministic_and_excludes_header(spark):
    rows = [
        (file_id, line_no, "same" if line_no else "header")
        for file_id in range(300)
        for line_no in range(41)
    ]
    rows += [(300, 0, "header"), (300, 1, " "), (300, 2, "only"), (301, 0, "header")]
    sampled_rows = collect_tuples(
        sample_file_records(Uploads(create_df(spark, rows, LINES_SCHEMA)))
    )

    assert_rows_equal(
        sample_file_records(
            Uploads(create_df(spark, rows[::-1], LINES_SCHEMA).repartition(5))
        ),
        set(sampled_rows),
    )
    assert Counter(row[0] for row in sampled_rows) == {
        **dict.fromkeys(range(300), 10),
        300: 1,
    }
    position_counts = Counter(row[1] for row in sampled_rows if row[0] < 300)
    assert position_counts.keys() == set(range(1, 41))
    assert all(
        abs(count - 75) < 4 * math.sqrt(75) for count in position_counts.values()
    )


def test_file_reports_handle_column_name_collision_after_suffixing(spark):
    uploads = Uploads(create_lines_df(spark, {1: "a,a,a0\nx,y,z"}))
    report = file_reports(uploads).first()
    assert [entry.column for entry in report.text_stats] == ["a0", "a1", "a0"]
    assert report.value_counts.keys() == {"a0", "a1"}


def test_column_renames_are_detected_by_values_and_tracked_across_files(any_spark):
    rng = random.Random(10)
    generators = {
        "serial": lambda: f"K-{rng.randrange(10**5):05}",
        "town": lambda: rng.choice(["Oslo", "Lima", "New York"]),
        "price": lambda: f"{rng.uniform(200, 900):.2f}",
        "ratio": lambda: f"{rng.random():.2f}",
        "day": lambda: f"2025-01-{rng.randint(10, 28)}",
    }

    def build_csv(num_rows=40, **fields):
        return "\n".join(
            [
                ",".join(fields),
                *(
                    ",".join(generators[f]() for f in fields.values())
                    for _ in range(num_rows)
                ),
            ]
        )

    files = {
        1: build_csv(code="serial", city="town", cost="price", share="ratio"),
        2: build_csv(part="ratio", amount="price", code="serial", place="town"),
        3: build_csv(0, part="ratio", total="price", code="serial", place="town"),
        4: build_csv(part="ratio", total="price", code="serial", shipped="day"),
        5: build_csv(elsewhere="serial"),
    }
    listing = [
        (file_id, "b", f"{'other' if file_id == 5 else 'feed'}/{file_id}.csv", 1, START)
        for file_id in files
    ]
    result_df = detect_renamed_columns(
        create_df(any_spark, listing, LISTING_SCHEMA),
        Uploads(create_lines_df(any_spark, files)),
    )
    assert_rows_equal(
        result_df.drop("similarity"),
        [
            ("b/feed/", "share", 1, 2, "share", "part"),
            ("b/feed/", "city", 1, 2, "city", "place"),
            ("b/feed/", "cost", 1, 2, "cost", "amount"),
            ("b/feed/", "cost", 2, 4, "amount", "total"),
        ],
    )
