"""Score document quality with boosted trees trained on document-level text features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from milepost.llm.arrays import (
    build_alphabet,
    code_points,
    to_list_array,
    group_indices,
    runs,
    split_lines,
    split_words,
    rebatch_by_text_size,
    hash_word_ngrams,
)
from milepost.llm.boosting import BoostedTrees, fit_trees
from milepost.llm.frames import collect_top_n, uniform
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

MAX_EXAMPLES = 50_000

_CHARACTER_CLASSES = (
    "symbol",
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "pause",
    "unprintable",
)
FEATURE_NAMES = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "log_characters",
    "log_words",
    "log_lines",
    "mean_word_bytes",
    "tiny_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "mean_line_bytes",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
    "top_line_share",
)
_STOPS = ".!?。！？"
_PAUSES = ",;:'\"()-’“”«»，、"


def score_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and assign every row a ``score`` from 0 to 1.

    The score depends only on the text, and a null text is treated as empty. Duplicate rows and rows
    with a null id are scored like any other. If there are no valid labels, every score is 0.5.
    """
    features = checkpoint_to_parquet(extract_quality_features(docs))
    return predict_quality(features, fit_quality_model(features, labels, max_examples))


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics``, a feature vector in :data:`FEATURE_NAMES` order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            matrix = _compute_features(batch["text"])
            features = to_list_array(
                matrix.ravel(), np.full(len(matrix), len(FEATURE_NAMES))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": features})

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(featurize, "doc_id long, statistics array<float>")


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Fit boosted trees on at most ``max_examples`` labelled rows, sampled by a hash of their ids.

    Labels other than 0 and 1 are ignored, and multiple labels for a document are averaged.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    examples = join_skewed(
        features, labels_by_doc.agg(avg("quality").alias("label")), "doc_id"
    )
    with_sample_key = examples.select(
        uniform("doc_id").alias("draw"), "statistics", "label"
    )
    sample = collect_top_n(with_sample_key, max_examples)
    matrix = _to_feature_matrix(sample["statistics"])
    return fit_trees(
        matrix, sample["label"].to_numpy(), n_trees, max_depth, learning_rate
    )


def predict_quality(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and ``score`` for the output of :func:`extract_quality_features`."""

    @arrow_udf("double")
    def quality_score(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(column)))

    return features.select("doc_id", quality_score("statistics").alias("score"))


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(FEATURE_NAMES))
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    char_codes, char_counts = code_points(texts)
    bins = (
        group_indices(char_counts) * len(_CHARACTER_CLASSES)
        + _classify_characters(build_alphabet(char_codes))[char_codes]
    )
    class_counts = np.bincount(bins, minlength=len(texts) * len(_CHARACTER_CLASSES))
    words = split_words(texts)
    lines = split_lines(texts)
    columns = [
        *(class_counts.reshape(len(texts), -1).T / np.maximum(char_counts, 1)),
        *np.log1p([char_counts, words.counts, lines.counts]),
        *_means_per_text(
            words.counts, words.lengths, words.lengths == 1, words.lengths > 20
        ),
        *_repetition_ratios(words.hashes, words.counts),
        *_repetition_ratios(*hash_word_ngrams(words, 3)),
        *_means_per_text(lines.counts, lines.lengths, lines.lengths < 30),
        *_means_per_text(lines.counts, np.isin(lines.last_bytes, list(b'.!?"'))),
        *_repetition_ratios(lines.hashes, lines.counts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    masks = {
        "upper": np.strings.isupper(characters),
        "lower": np.strings.isalpha(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "stop": np.isin(characters, list(_STOPS)),
        "pause": np.isin(characters, list(_PAUSES)),
        "unprintable": (characters < " ") | (characters == "�"),
    }
    class_ids = [_CHARACTER_CLASSES.index(name) for name in masks]
    return np.select(list(masks.values()), class_ids).astype(np.uint8)


def _means_per_text(counts: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    text_idx = group_indices(counts)
    return [
        np.bincount(text_idx, values, len(counts)) / np.maximum(counts, 1)
        for values in columns
    ]


def _repetition_ratios(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    keys = np.sort((group_indices(counts).astype(np.uint64) << 44) | (hashes >> 20))
    run_starts, run_lengths = runs(keys)
    text_idx = (keys[run_starts] >> 44).astype(np.int64)
    max_counts = np.zeros(len(counts), dtype=np.int64)
    np.maximum.at(max_counts, text_idx, run_lengths)
    duplicate_counts = counts - np.bincount(text_idx, minlength=len(counts))
    return np.array([duplicate_counts, max_counts]) / np.maximum(counts, 1)
