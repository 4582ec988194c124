import random

import numpy as np
import pytest

from tallyport.llm.queries import toxicity_scores
from tallyport.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic terms for testing.
INSULTS = ["grumblewort", "snivelpuff", "blatherkin"]
TRAINING_DOCS = [
    (key, f"{generate_text(key, 40)} {INSULTS[key % 3] * (key % 4 == 0)}")
    for key in range(400)
]


def train(spark, partitions):
    docs_df = create_documents_df(
        spark,
        [*TRAINING_DOCS, *TRAINING_DOCS[:9], (None, "x"), (400, None), (401, "y")],
        partitions,
    )
    labels = [(key, int(key % 4 == 0)) for key in range(400)] * 2 + [
        (None, 1),
        (400, 0),
        (401, None),
        (999, 1),
    ]
    return fit_toxicity(
        with_extra_columns(docs_df, "label", "toxic"),
        with_extra_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, partitions=3)


def test_detects_unseen_misspellings_and_keeps_clean_rows(spark, model):
    rng = random.Random(1)
    toxic_texts = [
        f"{generate_text(rng.random(), 25)} {word}!"
        for word in ("GRUMBLEWORRT", "snivelpuf", "bl@therkins")
    ]
    toxic_texts.append(generate_text(1, 300_000) + " blatherkin" * 9000)
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(2, 300_000),
                *(generate_text(rng.random(), 25) for _ in range(50)),
            ]
        )
    ]
    clean_rows += [(None, "no id")] * 2
    docs_df = with_extra_columns(
        create_documents_df(spark, clean_rows + list(enumerate(toxic_texts, 100))),
        "score",
    )
    assert_rows_equal(
        drop_toxic(docs_df, model), [(*row, "score") for row in clean_rows]
    )
    assert all(
        0 <= row.score <= 1 and row.score_ == "score"
        for row in score_toxicity(docs_df, model).collect()
    )


def test_training_is_deterministic_and_model_round_trips(spark, model, tmp_path):
    train(spark, partitions=1).save(spark, str(tmp_path))
    assert all(map(np.array_equal, ToxicityModel.load(spark, str(tmp_path)), model))


@pytest.mark.parametrize(
    "marks", [[], [(1, 1), (2, 1)]], ids=["no labels", "one class"]
)
def test_scores_default_to_half_when_a_class_is_missing(spark, marks):
    docs_df = create_documents_df(spark, TRAINING_DOCS[:3])
    fallback_model = fit_toxicity(docs_df, create_df(spark, marks, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, fallback_model).collect()] == [
        0.5
    ] * 3
    assert drop_toxic(create_documents_df(spark, []), fallback_model).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.1/labels.parquet"))
    held_out_df = (
        toxicity_scores(spark, str(data_dir / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
