"""Resample the sources of a corpus to match target weights.

Word counts are aggregated per source, and each source's target determines its sampling rate. A
document is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional
part of the rate. The random draw is a hash of the document id, so it is deterministic across reruns
and task retries. Text is only shuffled if there are too many sources to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sha2,
    struct,
    try_divide,
    when,
    xxhash64,
)

from milepost.llm.frames import broadcast_if_small, uniform, with_rank
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix."""

    weights: Sequence[float] | Mapping[str | None, float] = (3, 1, 2)
    """A mapping of source to weight (unlisted sources get 0), or a sequence of weights cycled over
    the sources in code point order, nulls last."""
    budget: float = 1.5
    """Target size of the mix, as a multiple of the corpus size."""
    max_rate: float = 2.0
    """Maximum sampling rate per source. Excess budget is redistributed to the other sources."""
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many copies of each row :func:`mix` emits.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies``. Null text has size 0, and a null source is treated as its own source. Sources with
    no words get no copies. Duplicate rows are counted separately, and rows with the same id share
    a random draw; rows with a null id derive the draw from their text.
    """
    word_counts = checkpoint_to_parquet(
        docs.select("doc_id", "source", _word_count(), _sampling_draw(config))
    )
    allocated = _with_copies(word_counts, _compute_source_targets(word_counts, config))
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Emit each row of ``docs``, unchanged, as many times as :func:`allocate_copies` specifies."""
    targets = _compute_source_targets(docs.select("source", _word_count()), config)
    allocated = _with_copies(
        docs.select("source", _sampling_draw(config), struct("*").alias("doc")), targets
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return allocated.select("doc", repeats).select("doc.*")


def _word_count() -> Column:
    return (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )


def _sampling_draw(config: MixConfig) -> Column:
    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return uniform(lit(f"mix {config.seed}"), sampling_key).alias("draw")


def _source_key() -> Column:
    """Return a fixed-width, null-safe join key for the source."""
    return coalesce(sha2("source", 256), lit(""))


def _compute_source_targets(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    totals = checkpoint_to_parquet(
        word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_weights(totals, config.weights)
    n_sources, total_words = totals.agg(count("*"), F.sum("source_size")).first()
    max_words = col("source_size") * float(config.max_rate)
    words_per_weight = _solve_words_per_weight(
        sources, max_words, config.budget * (total_words or 0)
    )
    target = least(max_words, col("weight") * words_per_weight)
    targets = sources.select(
        _source_key().alias("key"), "source_size", target.alias("target")
    )
    return broadcast_if_small(targets, n_sources)


def _with_weights(totals: DataFrame, weights: Sequence | Mapping) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return totals.withColumn("weight", coalesce(*cases, lit(0.0)))
    cycle = lit([float(weight) for weight in weights])
    ranked = with_rank(totals, asc_nulls_last("source"))
    return ranked.withColumn("weight", cycle[(col("rank") % len(weights)).cast("int")])


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for the words per unit of weight that use up the budget, subject to per-source caps."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_copies(df: DataFrame, targets: DataFrame) -> DataFrame:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    keyed = df.withColumn("key", _source_key())
    return join_skewed(keyed, targets, "key").withColumn("copies", copies)
