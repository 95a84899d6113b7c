"""Toxicity scoring with a fastText-style bag of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
classifier maps that mean to a probability. The embeddings and classifier are trained jointly. A
misspelled insult shares most n-grams with the spelling seen in training, so its embedding is similar.

Abuse is typically a few words in a long text, so a model that uses every n-gram tends to overfit to
the other words. Spark therefore first selects the n-grams associated with the label. Only those get
a trainable embedding; all other embeddings stay zero.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import to_code_points, sliced_udf, slices, sanitize_text
from reelmart.llm.softmax import Bags, Network, fit_network
from reelmart.sources.scratch import stage

TOXICITY_THRESHOLD = 0.3
MAX_DOCUMENTS = 20_000
MAX_SUBWORDS = 4_096

_MAX_SUBWORD_LENGTH = 6
_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SLICE_SIZE = 1 << 18
_WINDOW_SIZE = 1 << 16
_HASH_STEP = np.uint32(0x01000193)
_HASH_MIX = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# Control characters also delimit words. Other symbols are kept because they often substitute for letters.
_WORD_DELIMITERS = ' \xa0.,;:!?"()[]{}<>|/'
# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# Cap on the occurrences counted per text, so that one repetitive text cannot make its own n-grams significant.
_USES_PER_TEXT = 6


class ToxicityModel(NamedTuple):
    """The hash buckets of the selected n-grams, and the network whose embedding rows are in the same order."""

    buckets: np.ndarray
    network: Network


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_subwords: int = MAX_SUBWORDS,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full texts of a seeded sample of at most ``max_documents`` labelled ids.

    The limit bounds the size of the broadcast labels. With ``max_subwords`` it also bounds the feature
    bags collected to the driver; no text leaves the executors. Labels other than 0 and 1, null ids and
    ids without a document are ignored. Examples are deduplicated on (text, label), and null texts are
    treated as empty. If there are no toxic examples, the model scores every text near 0.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("id", F.lit(seed)), "id", "label"
    ).limit(max_documents)
    texts = docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    sample, _ = stage(
        texts.join(F.broadcast(sampled_labels), "id").drop("id").distinct()
    )

    subwords = (
        _select_significant_subwords(sample)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_subwords)
        .toArrow()
    )
    buckets = subwords["bucket"].to_numpy()

    bag_udf = sliced_udf(
        lambda chunk: _build_bags(chunk, buckets).to_arrow(), Bags.SQL_TYPE, _SLICE_SIZE
    )
    examples = sample.select(
        F.xxhash64("text").alias("draw"), "label", bag_udf("text").alias("bag")
    ).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    bags = Bags.from_arrow(examples["bag"].combine_chunks())
    return ToxicityModel(
        buckets,
        fit_network(
            bags, examples["label"].to_numpy(), subwords["pace"].to_numpy(), seed
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that each text is toxic, based only on its full content.

    Every row is scored independently, including duplicates. A null or empty text maps to the zero
    vector and gets the same score as a text with no selected n-grams. Other columns pass through
    unchanged, including nulls, but an existing ``toxicity`` column is replaced.
    There is no limit on text length, and an empty input produces an empty result.
    """
    return docs.withColumn("toxicity", _make_scoring_udf(model)(sanitize_text(text)))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, with their columns unchanged."""
    return docs.filter(_make_scoring_udf(model)(sanitize_text(text)) < threshold)


def _make_scoring_udf(model: ToxicityModel):
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(_build_bags(texts, model.buckets))[:, 1]
        )

    return sliced_udf(score, "double", _SLICE_SIZE)


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every character 3- to 6-gram in a word, including its boundary markers.

    The input is processed one window at a time to keep memory usage low even for a very large text.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = np.cumsum([0, *map(len, padded)])
    for window_start in range(0, len(joined) - 2, _WINDOW_SIZE):
        code_points = np.maximum(
            to_code_points(
                joined[window_start : window_start + _WINDOW_SIZE + _MAX_SUBWORD_LENGTH]
            ),
            _SPACE,
        )
        code_points[np.isin(code_points, to_code_points(_WORD_DELIMITERS))] = _SPACE
        text_indices = np.repeat(
            np.arange(len(padded)),
            np.diff(offsets.clip(window_start, window_start + _WINDOW_SIZE)),
        )
        hashes = code_points[:-1] * _HASH_STEP + code_points[1:]
        in_word = np.ones(len(code_points) - 1, bool)
        for length in range(3, _MAX_SUBWORD_LENGTH + 1):
            hashes = hashes[:-1] * _HASH_STEP + code_points[length - 1 :]
            in_word = in_word[:-1] & (code_points[length - 2 : -1] != _SPACE)
            starts = np.flatnonzero(in_word[:_WINDOW_SIZE])
            yield text_indices[starts], hashes[starts] * _HASH_MIX >> 32 - _BUCKET_BITS


def _count_values(chunks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values across all chunks, and their counts."""
    partial_counts = [
        np.unique(chunk, return_counts=True)
        for chunk in chain([np.zeros(0, np.int64)], chunks)
    ]
    values, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return values[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _build_bags(texts: pa.Array, selected_buckets: np.ndarray) -> Bags:
    """Compute each selected bucket's frequency per text, as a fraction of all n-grams in that text."""
    bucket_to_row = np.full(
        _NUM_BUCKETS, -1, np.min_scalar_type(-len(selected_buckets) - 1)
    )
    bucket_to_row[selected_buckets] = np.arange(len(selected_buckets))
    ngram_totals = np.zeros(len(texts), np.int64)

    def iter_matched_keys() -> Iterator[np.ndarray]:
        for text_indices, buckets in _hash_subwords(texts):
            ngram_totals[:] += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
            rows = bucket_to_row[buckets]
            matched = np.flatnonzero(rows >= 0)
            yield text_indices[matched] * _NUM_BUCKETS + rows[matched]

    keys, counts = _count_values(iter_matched_keys())
    key_text_indices = keys // _NUM_BUCKETS
    return Bags(
        np.searchsorted(key_text_indices, np.arange(len(texts) + 1)),
        keys % _NUM_BUCKETS,
        counts / ngram_totals[key_text_indices],
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's (bucket, clean, toxic, holders): occurrences per label, and toxic document frequency."""
    clean_counts, toxic_counts, toxic_doc_freq = np.zeros((3, _NUM_BUCKETS), np.int32)
    for batch in batches:
        for label, label_counts in enumerate((clean_counts, toxic_counts)):
            for texts in slices(
                batch["text"].filter(pc.equal(batch["label"], label)), _SLICE_SIZE
            ):
                keys, counts = _count_values(
                    text_indices * _NUM_BUCKETS + buckets
                    for text_indices, buckets in _hash_subwords(texts)
                )
                np.add.at(
                    label_counts,
                    keys % _NUM_BUCKETS,
                    np.minimum(counts, _USES_PER_TEXT).astype(np.int32),
                )
                np.add.at(toxic_doc_freq, keys % _NUM_BUCKETS, np.int32(label))
    seen = np.flatnonzero(clean_counts + toxic_counts)
    yield pa.record_batch(
        {
            "bucket": seen,
            "clean": clean_counts[seen],
            "toxic": toxic_counts[seen],
            "holders": toxic_doc_freq[seen],
        }
    )


def _select_significant_subwords(sample: DataFrame) -> DataFrame:
    """Return (bucket, evidence, pace) for buckets that occur in multiple toxic texts, significantly above chance.

    ``evidence`` is the G statistic. ``pace`` scales the learning rate of the bucket's embedding, and
    increases with the G statistic and with the log ratio of its toxic to its clean frequency.
    """
    partial_counts = sample.mapInArrow(
        _count_subwords, "bucket bigint, clean int, toxic int, holders int"
    )
    sum_exprs = (
        F.expr(f"double(sum({column})) AS {column}")
        for column in ("clean", "toxic", "holders")
    )
    counts, stats = stage(
        partial_counts.groupBy("bucket").agg(*sum_exprs),
        share="sum(toxic) / sum(clean + toxic + 1e-9)",
    )
    toxic_share = stats["share"] or 0.5
    expected_counts = {
        "toxic": f"(clean + toxic) * {toxic_share}D",
        "clean": f"(clean + toxic) * {1 - toxic_share}D",
    }
    g_statistic = " + ".join(
        f"2 * {observed} * ln(greatest({observed}, 1) / ({expected}))"
        for observed, expected in expected_counts.items()
    )
    log_ratio = (
        f"ln((toxic + 0.5D) / (clean + 0.5D) * {(1 - toxic_share) / toxic_share}D)"
    )
    return (
        counts.filter(f"holders > 1 AND toxic > {expected_counts['toxic']}")
        .withColumn("evidence", F.expr(g_statistic))
        .filter(f"evidence > {_G_TEST_CRITICAL_VALUE}")
        .selectExpr(
            "bucket",
            "evidence",
            f"sqrt(evidence - {_G_TEST_CRITICAL_VALUE}D) * {log_ratio} AS pace",
        )
    )
