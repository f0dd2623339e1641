"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, including any extra columns. Every stage accepts an empty
DataFrame.

Run it as ``python corpus_pipeline.py DATA OUTPUT``, or submit it to a cluster.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.llm.jaccard import drop_near_duplicates
from milepost.llm.language import fit_languages, filter_by_language_score
from milepost.llm.mixing import mix
from milepost.llm.packing import assemble_sequences, number_copies, pack_pieces
from milepost.llm.queries import tokenize_documents, load_documents, build_packing_index
from milepost.llm.secret_scan import redact_secrets
from milepost.session import build_session, release, checkpoint_to_parquet, settings

# Text is sent to Python workers in off-heap Arrow batches of up to 64 MB by default. The join in
# the second stage leaves the executor heap fully allocated, so the stages lower the batch size for
# the session.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH, _COUNTING_BATCH = "2m", "8m"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop texts that match no language.

    Null texts and texts without letters are dropped; a null ``lang`` or id is allowed. Texts are
    scored in full regardless of length, so duplicate rows are kept or dropped together. The minimum
    score is 0.5, and a tie between two languages scores at most 0.5.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SMALL_BATCH)
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null ids are dropped.

    Null texts and texts without words never match as duplicates. Texts are compared in full
    regardless of length. If rows share an id, the text that sorts last is used.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _COUNTING_BATCH)
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in texts of any length. Overlapping matches share one placeholder.

    All rows are kept, including duplicates, and null texts stay null.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SMALL_BATCH)
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Copies keep their ``doc_id`` and texts are never truncated. Duplicate rows count separately and
    are sampled equally often, because sampling is based on a hash of the row.
    """
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty.

    Only texts longer than a sequence are split. Chunks of equal length are placed in id order, and
    ``copy`` distinguishes the chunks of duplicate rows.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SMALL_BATCH)
    return number_copies(build_packing_index(docs))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("secret_scan", blank_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    The session configuration is restored afterwards.
    """
    return _apply_stages(spark, sf_dir, STAGES)


def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like :func:`run`, but keep the token ids and write the training data to a new directory.

    Writes the mixed ``documents``, the token id ``sequences``, and the ``pieces`` index that maps
    each document to its positions in the sequences.
    """
    docs = _apply_stages(spark, sf_dir, STAGES[:-1])
    docs.write.parquet(f"{output}/documents")
    with settings(spark, {_ARROW_BATCH_BYTES_KEY: _SMALL_BATCH}):
        packed = pack_pieces(tokenize_documents(docs))
    number_copies(packed.drop("ids")).write.parquet(f"{output}/pieces")
    assemble_sequences(packed).write.parquet(f"{output}/sequences")


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = load_documents(spark, sf_dir)
    with settings(spark, {_ARROW_BATCH_BYTES_KEY: _SMALL_BATCH}):
        for _, stage in stages:
            previous_docs, docs = docs, checkpoint_to_parquet(
                stage(spark, docs, sf_dir)
            )
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for documents, pieces and sequences"
    )
    arguments = parser.parse_args()
    export(build_session(), arguments.data, arguments.output)
