"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tallyport.llm.personal_data import find_personal_data, mask_pii
from tallyport.llm.queries import personal_data_spans
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, with_extra_columns
from tests.support import collect_by_key, get_physical_plan, write_parquet


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def collect_spans(spark, *texts):
    rows_by_id = collect_by_key(
        find_personal_data(create_documents_df(spark, enumerate(texts))), "doc_id"
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in rows_by_id[i].spans]
        for i, text in enumerate(texts)
    ]


def test_base_spans_match_reference_rules(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"..  --+@()_a1é😀\n",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "order",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(1500)),
    ]
    write_parquet(
        tmp_path / "documents.parquet", enumerate(texts), "doc_id bigint, text string"
    )
    result_df = personal_data_spans(spark, str(tmp_path))
    actual = collect_by_key(result_df, "doc_id")
    for key, text in enumerate(texts):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert list(actual[key])[1:6] == [
            *map(len, spans_by_kind),
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        ], text
        assert actual[key].spans.startswith(expected_spans)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_detection_uses_checksums_and_context(spark):
    assert collect_spans(
        spark,
        "to GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32",
        "Konto DE89370400440532013000",
        "Card: 378282246310005",
        "378282246310005 or 123-45-6789 or (212) 555-0100",
        "SSN 123-45-6789, not ssn 000-45-6789",
        "TÉLÉPHONE (212) 555-0100",
        "version 1.2.3.4",
        "4111111111111111 12/30",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        [("iban", "DE89370400440532013000", 1.0)],
        [("short_card", "378282246310005", 0.65)],
        [],
        [("ssn", "123-45-6789", 0.65)],
        [("national_phone", "(212) 555-0100", 0.65)],
        [("ip", "1.2.3.4", 0.55)],
        [("embedded_card", "4111111111111111", 0.6)],
    ]


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    long_texts = [
        "a" * 500_000 + " x@y.z",
        "7" * 500_000 + " x@y.z",
        "1 " * 250_000 + "x@y.z",
        "x@y" + ".z" * 100_000,
    ]
    *email_spans, ip_spans = collect_spans(spark, *long_texts, "é 1.2.3.4 " * 20_000)
    assert [[span[1] for span in spans] for spans in email_spans] == [["x@y.z"]] * 3 + [
        [long_texts[-1]]
    ]
    assert ip_spans == [("ip", "1.2.3.4", 0.8)] * 20_000


def test_masking_replaces_only_pii_spans(spark):
    expected = {"😀 a@b.co, é 10.0.0.1!": "😀 [EMAIL], é [IP]!", "x@1.2.3.4": "[EMAIL]"}
    expected |= {text: text for text in EDGE_CASE_TEXTS}
    assert (
        dict(
            create_documents_df(spark, enumerate(expected))
            .select("text", mask_pii(col("text")))
            .collect()
        )
        == expected
    )


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
    rows = find_personal_data(
        with_extra_columns(
            create_documents_df(spark, [(None, "a@b.c")] * 2), "spans", "kind"
        )
    ).collect()
    assert [(row.spans_, row.kind, len(row.spans)) for row in rows] == [
        ("spans", "kind", 1)
    ] * 2
