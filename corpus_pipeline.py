"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse with the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last return the same columns as their input, including any extra ones.
Every stage processes texts of any length without truncation and returns an empty table for empty input.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyport.llm.decontamination import decontaminate
from tallyport.llm.frames import pack_row, unpack_row
from tallyport.llm.personal_data import mask_pii
from tallyport.llm.pieces import PieceTokenizer
from tallyport.llm.queries import PIECE_MODEL, token_digests, toxicity_model
from tallyport.llm.segments import get_vocabulary_path
from tallyport.llm.simhash import drop_near_duplicates
from tallyport.llm.toxicity import drop_toxic
from tallyport.session import new_work_folder
from tallyport.sources.folders import escape_glob, glob_paths
from tallyport.sources.tables import read_parquet, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a classifier trained on the warehouse's labels.

    The score depends only on the text, so duplicate rows get the same result. Null and empty texts score as non-toxic.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (three-word shingles, Hamming distance up to 2), keeping the lowest id per cluster.

    Null and empty texts form one cluster. Exactly one row per cluster is kept, even if ids are duplicated or null.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where 13-word n-grams from the benchmark cover at least 5% of the text.

    The check depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return decontaminate(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        remove="documents",
        window=13,
        min_percent=5,
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates. Null, empty and PII-free texts are unchanged.
    """
    packed_df = pack_row(docs, text=mask_pii(col("text")))
    original, text = col("row"), col("text")
    updates = {
        "text": text,
        "n_chars": when(text != original["text"], length(text)).otherwise(
            original["n_chars"]
        ),
    }
    return packed_df.select(
        *(updates.get(name, original[name]).alias(name) for name in docs.columns)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids``, the token count, and digests of the ids and the decoded text to each row.

    Null and empty texts have no ids. An input column whose name collides with a new one gets an underscore suffix.
    """
    encoded_df = PieceTokenizer(spark, get_vocabulary_path(PIECE_MODEL)).round_trip(
        pack_row(docs, text=col("text"))
    )
    return unpack_row(encoded_df, "token_ids", *token_digests())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the warehouse's documents, with each stage reading the previous stage's Parquet output.

    Tables are written under ``output_dir``, or to a new shared folder. Rerunning with the same ``output_dir``
    resumes an interrupted run after its last completed stage.
    """
    base_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Each attempt writes to a unique path, so partial output never blocks a retry.
        success_markers = glob_paths(
            spark, f"{escape_glob(base_dir)}/{name}/*/_SUCCESS"
        )
        path = (
            posixpath.dirname(success_markers[0])
            if success_markers
            else f"{base_dir}/{name}/{uuid.uuid4().hex}"
        )
        if not success_markers:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_parquet(spark, path)
    return docs
