import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tallyport.llm.pieces import PieceTokenizer, merge_by_score
from tallyport.llm.queries import PIECE_MODEL, piece_round_trip
from tallyport.llm.segments import get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import column, collect_by_key


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return PieceTokenizer(spark, get_vocabulary_path(PIECE_MODEL))


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_by_score("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_by_score("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_by_score("abcd", {"ab": 3, "cd": 2, "bc": 4, "abcd": 1}) == ["abcd"]
    assert merge_by_score("", {}) == []


def test_token_ids_and_decoded_text_match_sentencepiece(spark, tokenizer, library):
    rng = random.Random(1)
    fragments = [
        *" ▁ \n\t\r.,-=*_aeht1é�😀日\x00",
        "<s>",
        "<0x41>",
        "   ",
        *map(library.id_to_piece, range(259, 32000, 40)),
    ]
    weights = [30] * 24 + [1] * (len(fragments) - 24)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(fragments, weights, k=rng.randint(1, 60)))
            for _ in range(1500)
        ),
    ]
    texts += [
        " " * 1001 + "a",
        "a" * 100_000,
        generate_text(1, 400_000),
        "same",
        "same",
    ]
    actual = collect_by_key(
        tokenizer.round_trip(create_documents_df(spark, enumerate(texts))), "doc_id"
    )
    for key, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (actual[key].token_ids, actual[key].decoded) == (
            ids,
            library.decode(ids),
        ), repr(text)


def test_decodes_arbitrary_ids_and_encodes_invalid_utf8(spark, tokenizer, library):
    sequences = [None, [], [1, 264, 2], [0, 230, 264], [264, None]]
    df = column(spark, sequences, "array<int>")
    expected = [
        library.decode([token_id for token_id in ids or [] if token_id is not None])
        for ids in sequences
    ]
    assert [row[0] for row in df.select(tokenizer.decode(df.x)).collect()] == expected
    # Synthetic input containing an invalid UTF-8 byte (0xFF).
    malformed_df = spark.sql("select string(x'61FF62') as text")
    assert malformed_df.select(tokenizer.encode(malformed_df.text)).first()[
        0
    ] == library.encode("a�b")


def test_handles_empty_input_null_ids_and_column_collisions(spark, tokenizer):
    assert tokenizer.round_trip(create_documents_df(spark, [])).collect() == []
    row = tokenizer.round_trip(
        with_extra_columns(
            create_documents_df(spark, [(None, "a")]), "decoded", "tokens"
        )
    ).first()
    assert (row.doc_id, row.decoded_, row.tokens, row.decoded) == (
        None,
        "decoded",
        "tokens",
        "a",
    )


def test_query_digests_match_sentencepiece(spark, data_dir, library):
    actual = collect_by_key(
        piece_round_trip(spark, str(data_dir / "sf0.001")), "doc_id"
    )
    for doc in spark.read.parquet(
        str(data_dir / "sf0.001/documents.parquet")
    ).collect():
        ids = library.encode(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert list(actual[doc.doc_id])[1:] == [len(ids), *digests]
