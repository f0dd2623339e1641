"""Detect PII in text using weak supervision, with no labelled examples.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts
the vote combinations, and expectation-maximisation uses those counts to estimate each labeler's
accuracy. The resulting soft labels train a logistic classifier, which also uses each span's shape
and context and makes the final prediction.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers are the base kinds:
they are reported if and only if they pass validation. The classifier handles all other kinds.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline

from milepost.llm.arrays import list_sizes, to_list_array, iter_chunk_slices
from milepost.llm.boosting import logistic
from milepost.llm.frames import collect_top_n
from milepost.llm.pii_candidates import BASE_KINDS, Candidate, find_candidates
from milepost.llm.pii_labelers import LABELERS
from milepost.llm.spans import SPANS_ARROW_TYPE, SPANS_SCHEMA, Span, redact, spans_in
from milepost.session import checkpoint_to_parquet

MAX_EXAMPLES = 50_000

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 50
# Prior log-odds that a candidate is PII.
_PRIOR_LOG_ODDS = -1.0
# Down-weight examples where all labelers abstain, since their label is just the prior.
_UNVOTED_WEIGHT = 0.25
_CUE_SLOTS, _CUES_PER_SPAN = 1 << 16, 6
_RIDGE, _STEPS = 1.0, 100
_SCAN_BATCH_BYTES = 1 << 22
# Everything the model needs from a text. ``identity`` is a hash used to sample training examples.
_CANDIDATE_VOTES_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, failed: boolean,
    identity: bigint, votes: array<tinyint>, cues: array<int>>>"""


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler ``accuracies`` and the classifier trained from them."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    cue_weights: np.ndarray

    def probability(self, votes: np.ndarray, cues: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is PII."""
        scores = votes @ self.vote_weights + self.cue_weights[cues].sum(axis=1)
        return logistic(_PRIOR_LOG_ODDS + scores)

    def judge(self, candidate_votes: pa.ListArray) -> Iterator[tuple[int, list[Span]]]:
        """Yield the row index and accepted spans for each row that has candidates."""
        sizes = list_sizes(candidate_votes)
        batch = pa.RecordBatch.from_struct_array(candidate_votes.flatten())
        spans = map(Span, *(batch[name].to_pylist() for name in Span._fields))
        is_positive = self.probability(*_extract_features(batch)) >= 0.5
        predictions = zip(spans, batch["failed"].to_pylist(), is_positive.tolist())
        for row in np.flatnonzero(sizes).tolist():
            yield row, list(_iter_accepted_spans(islice(predictions, sizes[row])))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        """Extract candidates from raw texts and classify them with :meth:`judge`."""
        return self.judge(_extract_candidate_votes(texts))


def fit_and_detect_pii(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Fit a model on ``docs`` and detect PII in the same documents, as in :func:`detect_pii`.

    Each text is read and scanned once. Training and inference both use the checkpointed votes.
    """
    votes_df = checkpoint_to_parquet(
        docs.select("doc_id", _candidate_votes_column("text"))
    )
    model = _fit_span_model(votes_df, max_examples)

    @arrow_udf(SPANS_SCHEMA)
    def predict_spans(candidate_votes: pa.Array) -> pa.Array:
        spans_by_row = dict(model.judge(candidate_votes))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(candidate_votes))],
            SPANS_ARROW_TYPE,
        )

    return votes_df.select("doc_id", predict_spans("ballots").alias("spans"))


def fit_pii_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Estimate labeler accuracies from all candidates, then train on at most ``max_examples``.

    If the corpus has no candidates, the model weights all labelers equally.
    """
    return _fit_span_model(
        checkpoint_to_parquet(docs.select(_candidate_votes_column("text"))),
        max_examples,
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and ``spans``, with spans sorted by start, then ``pii_candidates.KINDS``.

    Produces one row per input row, including duplicates and rows with a null id. Null or empty text
    has no spans. A span added by the classifier is never fully contained in an earlier span.
    """
    return docs.select("doc_id", spans_in("text", model.find).alias("spans"))


def redact_pii(
    docs: DataFrame, model: SpanModel, placeholder: str = "[PII]"
) -> DataFrame:
    """Return all rows of ``docs`` with PII replaced by ``placeholder``. Null text stays null."""
    return redact(docs, model.find, placeholder)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row per vote combination, with frequencies in ``counts``. Labeler errors are
    assumed independent (Dawid and Skene, 1979). Single-vote combinations carry no information about
    accuracy and are excluded. A labeler that performs worse than chance is ignored, not inverted.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_STEPS):
        posterior = logistic(votes @ _log_odds(accuracies))[:, None]
        n_correct = counts @ np.where(
            votes > 0, posterior, (votes < 0) * (1 - posterior)
        )
        n_votes = counts @ (votes != 0)
        accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        accuracies = accuracies.clip(min=0.5)
    return accuracies


def _fit_span_model(votes_df: DataFrame, max_examples: int) -> SpanModel:
    candidates = votes_df.select(inline("ballots")).select("identity", "votes", "cues")
    # Safe to collect: there are at most 3 ** len(LABELERS) vote combinations.
    combinations = candidates.groupBy("votes").count().toArrow()
    votes = _to_matrix(combinations["votes"], len(LABELERS))
    counts = combinations["count"].to_numpy()
    order = np.lexsort(votes.T)
    accuracies = estimate_accuracies(votes[order], counts[order])
    return _train_classifier(
        *_extract_features(collect_top_n(candidates, max_examples)), accuracies
    )


def _candidate_votes_column(text_col: str) -> Column:
    return arrow_udf(_extract_candidate_votes, _CANDIDATE_VOTES_SCHEMA)(text_col).alias(
        "ballots"
    )


def _extract_candidate_votes(texts: pa.Array) -> pa.Array:
    """Return each text's candidates in order, with their votes and cues."""
    sizes = np.zeros(len(texts), dtype=np.int64)
    batches = [_apply_labelers([])]
    for batch_slice in iter_chunk_slices(texts, _SCAN_BATCH_BYTES):
        by_row = dict(find_candidates(texts[batch_slice]))
        sizes[batch_slice][list(by_row)] = list(map(len, by_row.values()))
        batches.append(
            _apply_labelers(
                [candidate for row in sorted(by_row) for candidate in by_row[row]]
            )
        )
    return to_list_array(pa.concat_arrays(batches), sizes)


def _apply_labelers(candidates: list[Candidate]) -> pa.StructArray:
    spans = pa.array([c.span for c in candidates], SPANS_ARROW_TYPE.value_type)
    hashes = [zlib.crc32(f"{c.before}{c.value}{c.after}".encode()) for c in candidates]
    votes = [[labeler(c) for labeler in LABELERS] for c in candidates]
    columns = dict(zip(Span._fields, spans.flatten())) | {
        "failed": pa.array([c.valid is False for c in candidates], pa.bool_()),
        "identity": pa.array(hashes, pa.int64()),
        "votes": pa.array(votes, pa.list_(pa.int8())),
        "cues": pa.array(list(map(_hash_cues, candidates)), pa.list_(pa.int32())),
    }
    return pa.record_batch(columns).to_struct_array()


def _soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return logistic(_PRIOR_LOG_ODDS + votes @ _log_odds(accuracies))


def _train_classifier(
    votes: np.ndarray, cues: np.ndarray, accuracies: np.ndarray
) -> SpanModel:
    """Fit logistic regression on the soft labels, using a curvature bound for stable step sizes.

    Each example is duplicated with its votes masked, so the cue weights learn to classify spans on
    which all labelers abstain. With no examples, the vote weights stay at their estimated log-odds.
    """
    labels = np.tile(_soft_labels(votes, accuracies), 2)
    sample_weights = np.tile(np.where(votes.any(axis=1), 1, _UNVOTED_WEIGHT), 2)
    votes, cues = np.vstack([votes, np.zeros(votes.shape)]), np.vstack([cues, cues])
    prior_weights = _log_odds(accuracies)
    model = SpanModel(accuracies, prior_weights.copy(), np.zeros(_CUE_SLOTS))
    curvature = sample_weights * (np.count_nonzero(votes, axis=1) + _CUES_PER_SPAN) / 4

    def sum_by_cue(values: np.ndarray) -> np.ndarray:
        return np.bincount(cues.ravel(), np.repeat(values, _CUES_PER_SPAN), _CUE_SLOTS)

    vote_bound = curvature @ np.abs(votes) + _RIDGE
    cue_bound = sum_by_cue(curvature) + _RIDGE
    for _ in range(_STEPS):
        residuals = sample_weights * (labels - model.probability(votes, cues))
        deviation = model.vote_weights - prior_weights
        model.vote_weights[:] += (residuals @ votes - _RIDGE * deviation) / vote_bound
        model.cue_weights[:] += (
            sum_by_cue(residuals) - _RIDGE * model.cue_weights
        ) / cue_bound
    return model


def _iter_accepted_spans(
    predictions: Iterable[tuple[Span, bool, bool]],
) -> Iterator[Span]:
    max_end = 0
    for span, is_invalid, is_positive in predictions:
        if not is_invalid and (
            span.kind in BASE_KINDS or (is_positive and span.end > max_end)
        ):
            max_end = max(max_end, span.end)
            yield span


def _extract_features(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vote and hashed cue matrices, with one row per candidate."""
    return _to_matrix(batch["votes"], len(LABELERS)), _to_matrix(
        batch["cues"], _CUES_PER_SPAN
    )


def _hash_cues(candidate: Candidate) -> list[int]:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", candidate.value))
    words = candidate.words
    before = candidate.words_before
    after = candidate.words_after
    cues = ("", shape, words[:1], words[-1:], before[-1:], after[:1])
    feature_names = (
        f"{candidate.span.kind} {index} {cue}" for index, cue in enumerate(cues)
    )
    return [zlib.crc32(name.encode()) % _CUE_SLOTS for name in feature_names]


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, width)
