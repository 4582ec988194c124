"""Queries that run each corpus operator on a full warehouse table and return a compact, comparable result.

As in ``tallyport.plans``, these functions take ``(spark, warehouse)``. They read ``documents``
(``doc_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``,
``label``), ``labels`` (``doc_id``, ``toxic``) and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyport.llm.decontamination import find_contamination
from tallyport.llm.embeddings import find_near_duplicate_vectors
from tallyport.llm.frames import utf8_bytes
from tallyport.llm.packing import PackedCorpus
from tallyport.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from tallyport.llm.pieces import PieceTokenizer
from tallyport.llm.repeats import remove_repeats
from tallyport.llm.segments import get_vocabulary_path
from tallyport.llm.sharding import assign_shards
from tallyport.llm.simhash import find_near_duplicate_groups
from tallyport.llm.spans import total_span_length
from tallyport.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallyport.llm.warc import WebArchive
from tallyport.session import new_work_folder
from tallyport.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def document_shards(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one."""
    text_bytes = utf8_bytes(col("text"))
    metadata_df = _read_documents(spark, warehouse).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(metadata_df.withColumn("law", lit("rows")), shards=40)
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def archived_pages(
    spark: SparkSession, warehouse: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read them back through its index and return each record's metadata."""
    archive = WebArchive(spark, output_dir or new_work_folder(spark, "archive"))
    archive.write(read_table(spark, warehouse, "pages"), min_revisit_bytes=1000)
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the ids and decoded text."""
    tokenizer = PieceTokenizer(spark, get_vocabulary_path(PIECE_MODEL))
    return tokenizer.round_trip(_read_documents(spark, warehouse)).select(
        "doc_id", *token_digests()
    )


def embedding_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.98, and keep the first vector of each cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, warehouse, "embeddings"), min_cosine=0.98
    )


def packed_sequences(
    spark: SparkSession, warehouse: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed sequences of 2,048 token ids, and return the position of every segment."""
    corpus = PackedCorpus(spark, output_dir or new_work_folder(spark, "packed"))
    corpus.write(
        _read_documents(spark, warehouse),
        get_vocabulary_path(BYTE_PAIR_RANKS),
        sequence_length=2048,
    )
    return corpus.segments()


def personal_data_spans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the PII spans in each document and list them as ``kind:start:end``, with code point offsets."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]
    return find_personal_data(_read_documents(spark, warehouse)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every document with ``toxicity_model``, and flag those in the holdout set."""
    scored_df = score_toxicity(
        _read_documents(spark, warehouse), toxicity_model(spark, warehouse)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster documents by the SimHash of their three-word shingles, linking pairs within Hamming distance 2."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, warehouse), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and hash each document's remaining bytes."""
    return remove_repeats(_read_documents(spark, warehouse), window=100).select(
        "doc_id",
        length(utf8_bytes(col("text"))).cast("long").alias("n_bytes"),
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, and count the matching benchmark items."""
    overlap_df = find_contamination(
        _read_documents(spark, warehouse),
        read_table(spark, warehouse, "benchmark"),
        window=13,
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_model(spark: SparkSession, warehouse: str) -> ToxicityModel:
    """Train on two thirds of the labels. The rest are held out for evaluation, based on a hash of ``doc_id``."""
    return fit_toxicity(
        _read_documents(spark, warehouse),
        read_table(spark, warehouse, "labels").filter(~_is_held_out()),
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of the comma-separated ``token_ids`` and of ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
