"""Named queries that run each corpus operator on a full table in a data directory."""

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from milepost.llm.byte_pairs import decode, encode, read_ranks
from milepost.llm.embedding_dedup import find_near_duplicate_vectors
from milepost.llm.jaccard import find_near_duplicate_documents
from milepost.llm.language import fit_languages, identify_languages
from milepost.llm.mixing import allocate_copies
from milepost.llm.packing import pack_pieces
from milepost.llm.pii import fit_and_detect_pii
from milepost.llm.pii_candidates import BASE_KINDS
from milepost.llm.quality import score_quality
from milepost.llm.repeats import remove_duplicate_substrings
from milepost.llm.search import quantize, top_k
from milepost.llm.secret_scan import PATTERN_KINDS, scan_secrets
from milepost.llm.tokens import tokenize_and_chunk
from milepost.sources.inputs import ensure_parallelism

TOKENIZER_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_VECTOR_STRIDE = 50
QUALITY_THRESHOLD = 0.7


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by pattern and all detected spans."""
    return _build_span_report(
        scan_secrets(load_documents(spark, data_dir)), PATTERN_KINDS
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by quantized inner product."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors.filter(col("vec_id") % QUERY_VECTOR_STRIDE == 0), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the corpus size."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    allocations = allocate_copies(load_documents(spark, data_dir))
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    is_held_out = _assign_fold(4) == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_quality(load_documents(spark, data_dir), labels)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_documents(load_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_duplicate_substrings(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return build_packing_index(load_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by base kind and all detected spans."""
    return _build_span_report(
        fit_and_detect_pii(load_documents(spark, data_dir)), BASE_KINDS
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = load_documents(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    ranks = read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return decode(encode(load_documents(spark, data_dir), ranks), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table with enough partitions to use all cores."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that fit in one sequence.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_chunk(docs, path)


def build_packing_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for a query. Only queries expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
