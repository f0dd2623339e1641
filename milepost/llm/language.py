"""Two-stage language identification: predict the family, then the language within it.

Each text is converted to a profile of its hashed character 1-, 2- and 3-grams. One-vs-rest linear
support vector machines (SVMs) select the family. One-vs-one SVMs, each trained only to separate
two closely related languages, then vote on the language.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc

from milepost.llm.arrays import (
    build_alphabet,
    counts_to_offsets,
    code_points,
    list_sizes,
    to_list_array,
    group_indices,
    iter_chunk_slices,
)
from milepost.llm.boosting import logistic
from milepost.llm.frames import collect_top_n, uniform
from milepost.session import checkpoint_to_parquet

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indo-iranian": "bn fa gu hi mr ne pa ps ur",
    "austronesian": "id jv ms su tl",
}

# A family needs one SVM per label pair, so families with more labels than this are split.
_BRANCH_LABELS = 16
_PROFILE_BITS = 12
_PROFILE_SIZE = 1 << _PROFILE_BITS
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# SVM penalty for margin violations (C) and number of solver epochs.
_COST, _EPOCHS = 10.0, 12
# Maps a prediction on the SVM margin to 98% confidence.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family and the SVM weights, with one row per classifier."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]
    """Per family, one row per language pair. A positive margin predicts the first language."""

    def classify(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each profile's predicted language and the combined confidence of both stages."""
        labels = np.full(len(profiles), UNDETERMINED, dtype=object)
        scores = np.zeros(len(profiles))
        if not self.families:
            return labels, scores
        margins = profiles @ self.family_weights.T
        predicted_family = np.where(profiles.any(axis=1), margins.argmax(axis=1), -1)
        odds = np.exp(
            _CONFIDENCE_SLOPE / 2 * (margins - margins.max(axis=1, keepdims=True))
        )
        for family, (languages, weights) in enumerate(
            zip(self.families, self.pair_weights)
        ):
            rows = np.flatnonzero(predicted_family == family)
            winner, min_margin = _one_vs_one_vote(
                profiles[rows] @ weights.T, len(languages)
            )
            labels[rows] = np.array(languages, dtype=object)[winner]
            scores[rows] = logistic(_CONFIDENCE_SLOPE * min_margin) / odds[rows].sum(
                axis=1
            )
        return labels, scores.round(9)


def fit_languages(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on the full ``text`` and the ``lang`` label of at most ``max_examples`` documents.

    The sample budget is split evenly across languages. If there are more than ``max_examples``
    languages, the most frequent are used. Rows with a null ``lang`` or no letters are ignored.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    profiles, labels = _sample_training_examples(labelled, max_examples)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        code = re.split("[-_]", language.lower())[0]
        languages_by_family.setdefault(family_by_code.get(code, code), []).append(
            language
        )
    branches = [
        family[start : start + _BRANCH_LABELS]
        for family in languages_by_family.values()
        for start in range(0, len(family), _BRANCH_LABELS)
    ]

    def fit_svms(class_masks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.reshape(
            [_fit_linear_svm(profiles, *masks) for masks in class_masks],
            (-1, _PROFILE_SIZE),
        )

    branch_masks = [np.isin(labels, languages) for languages in branches]
    return LanguageModel(
        branches,
        fit_svms([(mask, ~mask) for mask in branch_masks]),
        [
            fit_svms([(labels == a, labels == b) for a, b in combinations(branch, 2)])
            for branch in branches
        ],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row.

    Predictions depend only on the text, so duplicate rows and null ids get no special handling.
    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if
    the model has no languages. Ties are broken alphabetically.
    """
    return docs.select("doc_id", _predict_language(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose language confidence is at least ``min_score``.

    If the model has no languages, only texts that are null or have no letters are dropped.
    """
    valid_docs = docs.filter(_has_letter())
    return (
        valid_docs.filter(_predict_language(model)["score"] >= min_score)
        if model.families
        else valid_docs
    )


def _has_letter() -> Column:
    # The JVM classifies letters newer than its Unicode tables as unassigned (Cn).
    return col("text").rlike(r"[\p{L}\p{Cn}]")


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels, scores = zip(
            *(
                model.classify(_compute_ngram_profiles(texts[chunk]))
                for chunk in _iter_profile_chunks(texts)
            )
        )
        columns = [
            pa.array(np.concatenate(labels), pa.string()),
            np.concatenate(scores),
        ]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    return predict("text")


def _sample_training_examples(
    labelled: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = collect_top_n(
        labelled.groupBy("lang").count(), max_examples, desc("count"), "lang"
    )

    def to_sparse_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_profile_chunks(batch["text"]):
                profiles = _compute_ngram_profiles(batch["text"][chunk]).astype(
                    np.float32
                )
                (row_idx, col_idx), sizes = profiles.nonzero(), np.count_nonzero(
                    profiles, axis=1
                )
                output = batch[chunk].drop_columns("text")
                output = output.append_column(
                    "cells", to_list_array(col_idx.astype(np.int16), sizes)
                )
                yield output.append_column(
                    "values", to_list_array(profiles[row_idx, col_idx], sizes)
                )

    counts_df = broadcast(labelled.sparkSession.createDataFrame(counts))
    sample_key = uniform("doc_id") * col("count")
    candidates = labelled.select("doc_id", "lang", "text").join(counts_df, "lang")
    candidates = candidates.select(sample_key.alias("draw"), "lang", "text")
    schema = "draw double, lang string, cells array<smallint>, values array<float>"
    sample_df = candidates.filter(col("draw") * len(counts) < max_examples)
    sample = collect_top_n(
        checkpoint_to_parquet(sample_df.mapInArrow(to_sparse_profiles, schema)),
        max_examples,
    )
    profiles = np.zeros((len(sample), _PROFILE_SIZE), dtype=np.float32)
    indices, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("cells", "values")
    )
    profiles[group_indices(list_sizes(sample["cells"])), indices] = values
    return profiles, np.array(sample["lang"].to_pylist(), dtype=object)


def _iter_profile_chunks(texts: pa.Array) -> Iterator[slice]:
    return iter_chunk_slices(texts, row_bytes=_PROFILE_SIZE)


def _compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's n-gram frequencies as a unit vector.

    Non-letters are treated as word boundaries. A text with no letters yields the zero vector.
    """
    codepoints, lengths = code_points(pc.utf8_lower(texts))
    alphabet = build_alphabet(codepoints)
    letters = np.where(np.strings.isalpha(alphabet), alphabet.view(np.uint32), 0)[
        codepoints
    ]
    padded = np.insert(letters, counts_to_offsets(lengths), 0)
    prev_chars = padded[:-2]
    chars = padded[1:-1]
    next_chars = padded[2:]
    # N-grams not centered on a letter are counted in an extra row that is dropped afterwards.
    row_offsets = (
        np.where(chars > 0, group_indices(lengths + 1)[:-1], len(texts))
        << _PROFILE_BITS
    )
    counts = np.zeros((len(texts) + 1) * _PROFILE_SIZE)
    hashes = np.zeros(len(chars), dtype=np.uint32)
    for character in (chars, prev_chars, next_chars):
        hashes = ((hashes ^ (hashes >> 15)) + character) * _NGRAM_HASH_MULTIPLIER
        counts += np.bincount(
            row_offsets + (hashes >> (32 - _PROFILE_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(-1, _PROFILE_SIZE)[:-1]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_linear_svm(
    profiles: np.ndarray, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_PROFILE_SIZE, dtype=np.float32)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    duals = [0.0] * len(profiles)
    diag_term = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(np.flatnonzero(is_positive | is_negative)).tolist():
            gradient = (
                signs[row] * float(profiles[row] @ weights) - 1 + diag_term * duals[row]
            )
            step = max(-duals[row], -gradient / (1 + diag_term))
            if step:
                duals[row] += step
                weights += step * signs[row] * profiles[row]
    return weights


def _one_vs_one_vote(
    margins: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-voted language's index and minimum margin, breaking ties by total margin."""
    pairwise = np.zeros((len(margins), n_languages, n_languages))
    first, second = np.triu_indices(n_languages, 1)
    pairwise[:, first, second], pairwise[:, second, first] = margins, -margins
    winner = ((pairwise > 0).sum(axis=2) + logistic(pairwise.mean(axis=2)) / 2).argmax(
        axis=1
    )
    pairwise[:, np.arange(n_languages), np.arange(n_languages)] = np.inf
    return winner, pairwise[np.arange(len(margins)), winner].min(axis=1)
