"""A bag-of-subwords toxicity classifier (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

A word's embedding is the sum of its character n-gram embeddings, a text's embedding is the mean over its words,
and a linear softmax layer turns that into a score. The embeddings and softmax layer are trained jointly. An unseen
misspelling still shares most of its n-grams with the intended word.

Abuse is often a few words among hundreds, so averaging over all of them would dilute the signal. N-grams are
therefore counted first, and only those overrepresented in toxic examples get a nonzero embedding.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import (
    HASH_MULTIPLIER,
    SPACE,
    HashSet,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    iter_batch_slices,
    expand_ranges,
)
from tallyport.llm.frames import pack_row, unpack_row, utf8_bytes
from tallyport.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from tallyport.scaling.ordered import top_n_per_group
from tallyport.session import checkpoint
from tallyport.sources.store import Store

THRESHOLD = 0.7

# Lengths in characters, counting the boundary space on either side of a word.
_NGRAM_LENGTHS = range(3, 7)

# @, $ and * are not separators because they are used to obfuscate letters.
_SEPARATORS = ASCII_NON_ALPHANUMERIC.translate(None, b"@$*")

# Shorter texts are averaged as if padded with neutral words. Otherwise a single n-gram would dominate their score.
_MIN_WORDS = 20

# Feature selection thresholds: an n-gram's minimum toxic-to-clean frequency ratio and minimum
# log-likelihood ratio (G statistic).
_MIN_FACTOR, _MIN_EVIDENCE = 2.0, 3.0

_EXAMPLES_PER_TASK = 500
_LEARNING_RATE, _WEIGHT_DECAY = 0.1, 1e-5


class SubwordBags(NamedTuple):
    """A sparse matrix of ``size`` texts by subwords, holding subword counts normalised by each text's word count."""

    size: int
    texts: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    def mean_of(self, values: np.ndarray) -> np.ndarray:
        """Sum the subword ``values`` within each word, then average over the words of each text."""
        return np.bincount(self.texts, self.shares * values[self.subwords], self.size)


class ToxicityModel(NamedTuple):
    """Sorted ``subwords`` hashes, their embedding ``vectors``, and a softmax layer over the clean and toxic classes."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Nulls and texts with no words use only the biases."""
        vocabulary = HashSet.of(self.subwords)
        return apply_text_udf(
            lambda texts: pa.array(
                self.predict(_build_subword_bags(texts, vocabulary))
            ),
            "double",
            make_valid_utf8(text),
        )

    def predict(self, bags: SubwordBags) -> np.ndarray:
        # Averaging and the output layer are both linear, so each embedding can be projected before it is averaged.
        projected = (self.vectors @ self.weights).T
        logits = np.stack(
            [
                bags.mean_of(values) + bias
                for values, bias in zip(projected, self.biases)
            ]
        )
        return np.exp(logits[1] - np.logaddexp(*logits))

    def save(self, spark: SparkSession, folder: str) -> None:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        Store(spark, folder).write("toxicity.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        return cls(**np.load(io.BytesIO(Store(spark, folder).read("toxicity.npz"))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples_per_class: int = 3000,
    max_subwords: int = 4096,
    dimensions: int = 16,
    steps: int = 200,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, with both classes weighted equally.

    At most ``examples_per_class`` full texts per class are sampled by hash. The texts stay on the executors.
    Only their subword bags are collected, each with at most ``max_subwords`` entries. The result does not depend
    on partitioning.

    Rows with a null id or any other label are ignored, and null texts are treated as empty. Duplicate rows and most
    near-duplicates count once, and a document with both labels counts in both classes. If either class has no
    examples, the model cannot discriminate and every text scores 0.5.
    """
    texts_df = docs.select(quoted_col(doc_id), quoted_col(text))
    labels_df = labels.select(quoted_col(doc_id), quoted_col(label))
    examples = _sample_training_examples(texts_df, labels_df, examples_per_class)
    subwords, log_ratios = _select_discriminative_subwords(examples, max_subwords)
    if not len(subwords):
        return ToxicityModel(
            subwords, np.zeros((0, dimensions)), np.zeros((dimensions, 2)), np.zeros(2)
        )
    vocabulary = HashSet.of(subwords)

    def to_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            bags = _build_subword_bags(chunk["text"], vocabulary)
            entry_keys, entry_indices = np.unique(
                bags.texts << 32 | bags.subwords, return_inverse=True
            )
            offsets = np.searchsorted(entry_keys >> 32, np.arange(bags.size + 1))
            flat_values = {
                "subwords": entry_keys.astype(np.int32),
                "shares": np.bincount(entry_indices, bags.shares).astype(np.float32),
            }
            columns = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in flat_values.items()
            }
            yield pa.record_batch(
                {"draw": chunk["draw"], "label": chunk["label"], **columns}
            )

    schema = "draw long, label int, subwords array<int>, shares array<float>"
    table = (
        examples.mapInArrow(to_bags, schema)
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    entries = (
        pc.list_parent_indices(table["shares"]),
        *map(pc.list_flatten, (table["subwords"], table["shares"])),
    )
    bags = SubwordBags(len(table), *(column.to_numpy() for column in entries))
    return _train(
        bags, table["label"].to_numpy(), subwords, log_ratios, dimensions, steps
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` column. Rows are scored independently, and empty input returns no rows."""
    return unpack_row(pack_row(docs, score=model.score(quoted_col(text))), "score")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return unpack_row(
        pack_row(docs, score=model.score(quoted_col(text))).filter(
            col("score") < threshold
        )
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample ``label`` and ``text`` rows for training, keyed by a MinHash (``draw``) unique within each class."""
    valid_labels = (
        labels.toDF("doc_id", "label")
        .filter("double(label) in (0, 1)")
        .selectExpr("doc_id", "int(label) as label")
    )
    examples = texts.toDF("doc_id", "text").join(
        broadcast(_sample_per_class(valid_labels.distinct(), examples_per_class)),
        "doc_id",
    )
    examples = examples.select(
        "label", utf8_bytes(make_valid_utf8("text")).alias("text")
    )
    examples = examples.withColumn(
        "draw", apply_text_udf(_min_hash, "long", col("text"))
    )
    num_partitions = -(-2 * examples_per_class // _EXAMPLES_PER_TASK)
    deduplicated = checkpoint(
        top_n_per_group(examples, ["label", "draw"], ["text"], 1)
        .drop("rank")
        .repartition(num_partitions, "draw")
    )
    # Document ids may not be unique, so reapply the per-class limit after the join.
    sampled_keys = checkpoint(
        _sample_per_class(deduplicated.select("label", "draw"), examples_per_class)
    )
    return deduplicated.join(broadcast(sampled_keys), ["label", "draw"], "left_semi")


def _sample_per_class(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hash for each ``label``. No task emits more than that per label."""
    row_hash = xxhash64(*df.columns)
    clean, toxic = (
        df.filter(col("label") == label).orderBy(row_hash).limit(limit)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _select_discriminative_subwords(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log frequency ratios of the n-grams most significantly associated with toxicity."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            hashes, frequencies = _document_frequencies(
                chunk["text"], chunk["label"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "hash": hashes.view(np.int64),
                    "clean": frequencies[0],
                    "toxic": frequencies[1],
                }
            )

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            when(n > 0, n * log(n / n_docs)).otherwise(0.0)
            for n in (doc_freq, n_docs - doc_freq)
        )

    n_clean, n_toxic = examples.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    if not (n_clean and n_toxic):
        return np.zeros(0, np.uint64), np.zeros(0)
    clean_freq = F.sum("clean")
    toxic_freq = F.sum("toxic")
    n_total = n_clean + n_toxic
    g_statistic = 2 * (
        log_likelihood(clean_freq, n_clean)
        + log_likelihood(toxic_freq, n_toxic)
        - log_likelihood(clean_freq + toxic_freq, n_total)
    )
    log_ratio = log(
        (toxic_freq / n_toxic + 1 / n_total) / (clean_freq / n_clean + 1 / n_total)
    )
    selected = (
        examples.mapInArrow(count_ngrams, "hash long, clean long, toxic long")
        .groupBy("hash")
        .agg(g_statistic.alias("evidence"), log_ratio.alias("leaning"))
        .filter((col("evidence") >= _MIN_EVIDENCE) & (exp("leaning") >= _MIN_FACTOR))
        .orderBy(desc("evidence"), "hash")
        .limit(limit)
        .toArrow()
    )
    hashes = selected["hash"].to_numpy().view(np.uint64)
    return np.sort(hashes), selected["leaning"].to_numpy()[np.argsort(hashes)]


def _train(
    bags: SubwordBags,
    labels: np.ndarray,
    subwords: np.ndarray,
    log_ratios: np.ndarray,
    dimensions: int,
    steps: int,
) -> ToxicityModel:
    """Minimise cross-entropy jointly over the embeddings, weights and biases using full-batch Adam.

    Each embedding is scaled by a factor that grows with its n-gram's toxic-to-clean log ratio. Under weight
    decay, the model then prefers high-ratio n-grams to those that separate the training examples by chance.
    """
    scales = 10 * (log_ratios[:, None] / log_ratios.max()) ** 2
    embeddings = np.zeros((len(subwords), dimensions))
    biases = np.zeros(2)
    weights = np.random.default_rng(0).normal(size=(dimensions, 2)) / np.sqrt(
        dimensions
    )
    adam_states = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (embeddings, weights, biases)
    ]
    sample_weights = 0.5 / np.bincount(labels)[labels]
    signs = np.array([-1.0, 1.0])

    for step in range(1, steps + 1):
        errors = sample_weights * (
            ToxicityModel(subwords, scales * embeddings, weights, biases).predict(bags)
            - labels
        )
        projection_grad = scales * np.outer(
            np.bincount(bags.subwords, bags.shares * errors[bags.texts], len(subwords)),
            signs,
        )
        gradients = (
            projection_grad @ weights.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ projection_grad + _WEIGHT_DECAY * weights,
            errors.sum() * signs,
        )
        for (param, first_moment, second_moment), gradient in zip(
            adam_states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
            )
            param -= _LEARNING_RATE * (1 - step / (steps + 1)) * direction
    return ToxicityModel(subwords, scales * embeddings, weights, biases)


def _min_hash(texts: pa.Array) -> pa.Array:
    """Return the minimum hash of each text's eight-word shingles. Near-duplicates usually share this value."""
    words = split_words(texts, _SEPARATORS)
    text_indices, starts, ends = words.windows(8)
    min_hashes = np.full(len(texts), 2**32)
    np.minimum.at(
        min_hashes,
        text_indices,
        np.fromiter(map(zlib.crc32, words.phrases(starts, ends)), np.int64),
    )
    return pa.array(min_hashes)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's word count, each word's dictionary index, and the dictionary of distinct words."""
    words = split_words(
        pc.utf8_lower(texts.cast(pa.string())).cast(pa.binary()), _SEPARATORS
    )
    encoded = unflatten_bytes(words.joined, words.offsets).dictionary_encode()
    return words.counts, encoded.indices.to_numpy(), encoded.dictionary


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(word index, hash)`` of every character n-gram. Each word must end in a space."""
    characters = np.frombuffer(
        f" {flatten_bytes(words)[0].tobytes().decode()}".encode("utf-32-le"), "<u4"
    )
    is_word_char = characters != SPACE
    word_indices = np.cumsum(~is_word_char) - 1
    hashes = (characters + HASH_MULTIPLIER) * HASH_MULTIPLIER
    within_word = np.ones(len(characters), bool)
    ngrams = []
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + characters[length - 1 :]) * HASH_MULTIPLIER
        within_word = within_word[:-1]
        if length in _NGRAM_LENGTHS:
            ngrams.append(
                (word_indices[: len(hashes)][within_word], hashes[within_word])
            )
        within_word = within_word & is_word_char[length - 1 :]
    return tuple(map(np.concatenate, zip(*ngrams)))


def _expand_to_subwords(
    word_ids: np.ndarray, parent_word_ids: np.ndarray, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand words into ``(position in word_ids, subword)`` pairs, given the parent word of each of ``subwords``."""
    sizes = np.bincount(parent_word_ids, minlength=word_ids.max(initial=0) + 1)
    positions, subword_indices = expand_ranges(
        sizes_to_offsets(sizes)[word_ids], sizes[word_ids]
    )
    return (
        positions,
        subwords[np.argsort(parent_word_ids, kind="stable")][subword_indices],
    )


def _build_subword_bags(texts: pa.Array, vocabulary: HashSet) -> SubwordBags:
    word_counts, word_ids, distinct_words = _dictionary_encode_words(texts)
    parent_word_ids, hashes = _hash_char_ngrams(distinct_words)
    matches, subwords = vocabulary.find(hashes)
    positions, subwords = _expand_to_subwords(
        word_ids, parent_word_ids[matches], subwords
    )
    text_indices = np.repeat(np.arange(len(texts)), word_counts)[positions]
    return SubwordBags(
        len(texts),
        text_indices,
        subwords,
        1 / np.maximum(word_counts, _MIN_WORDS)[text_indices],
    )


def _document_frequencies(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their document frequencies per class."""
    word_counts, word_ids, distinct_words = _dictionary_encode_words(texts)
    parent_word_ids, hashes = _hash_char_ngrams(distinct_words)
    encoded = pa.array(hashes).dictionary_encode()
    positions, subwords = _expand_to_subwords(
        word_ids, parent_word_ids, encoded.indices.to_numpy()
    )
    frequencies = np.zeros((2, len(encoded.dictionary)), np.int64)
    for label, text_subwords in zip(
        labels, np.split(subwords, np.searchsorted(positions, np.cumsum(word_counts)))
    ):
        # NumPy increments a repeated index only once, so each n-gram counts once per text.
        frequencies[label, text_subwords] += 1
    return encoded.dictionary.to_numpy(), frequencies
