"""Tests for column expressions, using Python's parsers and arithmetic as the reference."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tallyport.functions import csv_text, fingerprints, inference, objects, text
from tallyport.functions.numbers import percentage, round_columns
from tests import awkward, brute_force
from tests.support import column, create_df, collect_tuples

FIELDS = st.lists(
    st.none() | st.text('ab ,"é\U0001f600', min_size=1, max_size=5),
    min_size=2,
    max_size=5,
)


def apply(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in column(spark, values, data_type).select(function(col("x"))).collect()
    ]


LENIENT_LINES = {
    "a,,c,": ["a", None, "c", None],
    ' a ,"", ': [" a ", None, " "],
    '"a,b",c': ["a,b", "c"],
    r'"say \"hi\", then go",2': ['say "hi", then go', "2"],
    '"a ""b"" c",d': ['"a ""b"" c"', "d"],
    '5" nail,x"y"': ['5" nail', 'x"y"'],
    '1,"runs, to the end': ["1", "runs, to the end"],
    r'c:\tmp,"d:\tmp$1"': [r"c:\tmp", r"d:\tmp$1"],
}


def test_lenient_fields(spark):
    assert apply(spark, csv_text.lenient_fields, LENIENT_LINES) == list(
        LENIENT_LINES.values()
    )


def test_lenient_fields_match_spark_csv_reader(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("\n".join(LENIENT_LINES))
    csv_df = spark.read.schema("a string, b string, c string, d string").csv(
        str(tmp_path)
    )
    assert collect_tuples(csv_df) == [
        tuple((fields + [None] * 4)[:4]) for fields in LENIENT_LINES.values()
    ]


def test_trailing_unclosed_quote_parses_as_null_field(spark):
    assert apply(spark, csv_text.lenient_fields, ['1,"']) == [["1", None]]


@given(st.lists(FIELDS, min_size=40, max_size=60))
def test_lenient_fields_round_trip_with_backslash_escapes(spark, records):
    assert apply(spark, csv_text.lenient_fields, map(awkward.line, records)) == records


@given(st.lists(FIELDS, min_size=40, max_size=60))
def test_standard_fields_round_trip_with_python_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert all(apply(spark, csv_text.is_standard_record, lines))
    assert apply(spark, csv_text.standard_fields, lines) == records


def test_is_standard_record_rejects_malformed_quoting(spark):
    assert not any(
        apply(
            spark,
            csv_text.is_standard_record,
            ['a"b', '"a"b', '"a', ' "a"', r'"a\"b"', '"a""'],
        )
    )


def test_parses_field_with_many_escaped_quotes(spark):
    assert apply(spark, csv_text.lenient_fields, ['"' + 'a\\"' * 100_000 + '"']) == [
        ['a"' * 100_000]
    ]
    assert apply(spark, csv_text.standard_fields, ['"' + 'a""' * 100_000 + '"']) == [
        ['a"' * 100_000]
    ]


def test_infers_narrowest_type_and_canonicalizes_literals(spark):
    edge_cases = [
        "41d",
        "1f",
        "0x1F",
        "12:30",
        "1e",
        ".",
        "-",
        "+Inf",
        "inf",
        "nan",
        "yes",
        "t",
        "٣",
        "7\n",
    ]
    edge_cases += [
        "2025-1-1",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "2023-02-29",
        "-1e-5",
        "1-2",
        "1" * 10,
    ]
    values = [
        value for literals in awkward.LITERALS_BY_TYPE.values() for value in literals
    ] + edge_cases
    inferred_types = apply(
        spark,
        lambda x: inference.narrowest_type(inference.compatible_type_mask(x)),
        values,
    )
    assert dict(zip(values, inferred_types)) == {
        value: brute_force.infer_type([value]) for value in values
    }

    pairs = [
        (value, type_name)
        for type_name, literals in awkward.LITERALS_BY_TYPE.items()
        for value in literals
    ]
    canonical_df = create_df(spark, pairs, "x string, name string").select(
        inference.canonical_text(col("x"), col("name"))
    )
    parsed_values = [
        (type_name, repr(brute_force.parse(value, type_name)))
        for value, type_name in pairs
    ]
    canonical_texts = [
        (type_name, row[0])
        for (_, type_name), row in zip(pairs, canonical_df.collect())
    ]
    assert (
        len(set(parsed_values))
        == len(set(canonical_texts))
        == len(set(zip(parsed_values, canonical_texts)))
    )


def test_percentage_rounding_matches_python(spark):
    pairs = [
        (part, total)
        for total in (0, 7, 16, 80, 400, 2000, 4000)
        for part in range(total + 1)
    ]
    percentages_df = create_df(spark, pairs, "part long, whole long").select(
        percentage(col("part"), col("whole"))
    )
    assert [row[0] for row in percentages_df.collect()] == [
        brute_force.percent(*pair) for pair in pairs
    ]


def test_statistics_round_half_away_from_zero(spark):
    stats_df = create_df(
        spark,
        [(x, x) for x in (2.45, -2.45, 6.25, 60.74999999999999)],
        "min double, mean double",
    )
    assert collect_tuples(stats_df.withColumns(round_columns("min", "mean"))) == [
        (2.5, 2.5),
        (-2.5, -2.5),
        (6.3, 6.3),
        (60.7, 60.8),
    ]


# The email addresses and phone numbers are synthetic test data.
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.lower_case, {"ΟΔΟΣ İI": "οδος i\u0307i", None: None}),
        (text.normal_form, {"  New   YORK ": "new york", "É\tx": "é\tx", " ": ""}),
        (text.value_format, {"Ab-12": "a-99", "e\u0301t ٣": "a ٣", "東京3": "a9"}),
        (text.is_blank, {"": True, " \t\r\n": True, "\u00a0": False}),
        (
            text.is_placeholder,
            {" N/A\n": True, "-": True, "--": False, "UN\u212aNOWN": False},
        ),
        (text.email_identity, {" A@X.test ": "a@x.test", "none": None}),
        (text.phone_identity, {"(555) 010-1": "5550101", "555 010": None}),
        (objects.file_name, {"s3://b/d/f.csv": "f.csv", "s3://b/d/": "", "f": "f"}),
        (objects.bucket_name, {"s3://b/d/f.csv": "b", "s3://": "", "b/f": None}),
        (
            objects.report_location,
            {
                "a 1:%": "metrics/a 1:%.json",
                "a/b": None,
                "_x": None,
                "": None,
                "é" * 126: None,
            },
        ),
        (
            lambda bucket: objects.report_location(lit("r"), bucket),
            {"b c": "b c/metrics/r.json", "..": None},
        ),
        (
            objects.is_plain_path,
            {"a/.b/_c": True, "a/../b": False, "/a": False, "a//b": False, "a/": False},
        ),
        (
            lambda key: objects.feed_name(lit("b"), key),
            {"d/é/f.csv": "b/d/é/", "f.csv": "b/", "d/": "b/d/"},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_comparison_key_avoids_collisions_between_text_and_digest(spark):
    def build_key_expr(_):
        return expr(fingerprints.comparison_key("x"))

    (digest,) = apply(spark, build_key_expr, ["x" * 100])
    keys = apply(
        spark, build_key_expr, ["x" * 100, digest, "x" * 99 + "y", "x", "", None]
    )
    assert len(set(keys)) == 6
