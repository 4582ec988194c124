import random
import re

import pytest

from tallyport.llm.decontamination import decontaminate, find_contamination
from tallyport.session import BROADCAST_BYTES, clone_session
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_by_key,
    get_physical_plan,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = extract_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        ngram_size = min(window, len(item))
        ngrams = (
            [item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)]
            if item
            else []
        )
        for i in range(len(words) - ngram_size + 1):
            if words[i : i + ngram_size] in ngrams:
                hits.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return [
        len(words),
        len(hits),
        sorted(map(str, matched_ids - {None})),
        bool(hits) and 20 * len(hits) >= len(words),
    ]


@pytest.mark.parametrize("limit", [2**26, 3000], ids=["one broadcast", "in parts"])
def test_contamination_matches_brute_force(spark, limit):
    session = clone_session(spark, {BROADCAST_BYTES: str(limit)})
    rng = random.Random(4)

    def random_text(num_words):
        words = rng.choices(
            ["a", "B", "b", "É", "é", "7", "longwordone", "longwordtwo"], k=num_words
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n", "-"]) for word in words)

    items = [(key, random_text(rng.randint(3, 9))) for key in range(5, 25)]
    items += [
        (1, None),
        (2, "..."),
        (None, random_text(5)),
        (5, random_text(6)),
        items[3],
        (3, "x"),
        (4, "longwordsix"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randint(1, 120)) for _ in range(200))]
    result_df = find_contamination(
        create_documents_df(session, enumerate(texts)),
        create_df(session, items, ITEMS_SCHEMA),
        window=4,
    )
    actual = collect_by_key(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        "doc_id",
    )
    assert [list(actual[key])[1:] for key in range(len(texts))] == [
        brute_force_contamination(text, items, 4) for text in texts
    ]


def test_removes_contaminated_documents_or_spans(spark):
    passage = generate_text(0, 13)
    benchmark_df = create_df(spark, [(1, passage)], ITEMS_SCHEMA)
    at_threshold = generate_text(1, 247)
    below_threshold = generate_text(1, 248)
    long_text = generate_text(2, 500_000)
    rows = [
        (1, f"{at_threshold} {passage}"),
        (2, f"{passage}; {below_threshold}"),
        (3, f"{long_text} {passage}"),
        *[(None, None)] * 2,
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "spans", "contaminated", "row"
    )
    extra_values = ("spans", "contaminated", "row")
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df), [row + extra_values for row in rows[1:]]
    )
    cleaned_rows = [
        (1, f"{at_threshold} "),
        (2, f"; {below_threshold}"),
        (3, f"{long_text} "),
        *rows[3:],
    ]
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, remove="spans"),
        [row + extra_values for row in cleaned_rows],
    )


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = decontaminate(
        create_df(spark, [(1, "a")], "doc_id bigint, text string"),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    assert_rows_equal(result_df, [(1, "a")])
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
