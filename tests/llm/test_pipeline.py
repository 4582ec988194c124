import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyport.llm.queries import PIECE_MODEL
from tallyport.llm.segments import get_vocabulary_path
from tests.llm.support import generate_text
from tests.support import assert_rows_equal, create_df, write_parquet

EXTRA_COLUMNS = ("row", "score", "spans", "token_ids", "a.b")
SCHEMA = "doc_id bigint, text string, n_chars bigint, " + ", ".join(
    f"`{name}` string" for name in EXTRA_COLUMNS
)

# The toxic term and email address are synthetic.
CLEAN_DOCS = [
    *((key, generate_text(key, 40)) for key in range(150)),
    (300, None),
    (301, generate_text(301, 200_000)),
    (None, "no id"),
]
TOXIC_DOCS = [(key, f"{generate_text(key, 40)} grumblewort") for key in range(150, 200)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1].replace(" ", "\n")),
    (401, ""),
    (402, CLEAN_DOCS[-2][1] + " and more"),
]
LEAK = (500, f"{generate_text(500, 50)} {generate_text(501, 20)}")
PERSONAL = (600, "Écris à jo@mail.example, merci")


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (*row, None, *EXTRA_COLUMNS)
        for row in (*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, LEAK, PERSONAL)
    ]
    write_parquet(warehouse_dir / "documents.parquet", rows, SCHEMA)
    write_parquet(
        warehouse_dir / "labels.parquet",
        [(key, int(key >= 150)) for key in range(200)],
        "doc_id bigint, toxic int",
    )
    write_parquet(
        warehouse_dir / "benchmark.parquet",
        [(1, generate_text(501, 20))],
        "item_id bigint, text string",
    )
    return str(warehouse_dir)


def test_applies_all_stages_and_resumes_on_rerun(spark, warehouse, tmp_path):
    actual = corpus_pipeline.run(spark, warehouse, str(tmp_path)).collect()
    expected = [(*row, None, *EXTRA_COLUMNS) for row in CLEAN_DOCS] + [
        (600, "Écris à [EMAIL], merci", 22, *EXTRA_COLUMNS)
    ]
    assert_rows_equal([row[:8] for row in actual], expected)
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(PIECE_MODEL)
    )
    assert all(
        row.token_ids == reference_tokenizer.encode(row.text or "") for row in actual
    )

    assert corpus_pipeline.run(spark, warehouse, str(tmp_path)).count() == len(expected)
    assert len(list(tmp_path.glob("*/*"))) == len(corpus_pipeline.STAGES)


def test_stages_handle_empty_input_and_preserve_schema(spark, warehouse):
    docs_df = create_df(spark, [], SCHEMA)
    stage_outputs = [
        stage(spark, docs_df, warehouse) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    assert not any(df.collect() for df in stage_outputs)
