"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "_join_key _part component_id copies count doc draw key leader length node offset rank row "
    "score size spans statistics target token verdict"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, plus conflicting columns."""
    records = [dict(zip(_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)), partitions
    )


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding)``, plus conflicting columns."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table), 3)


def with_conflicting_columns(df: DataFrame, partitions: int) -> DataFrame:
    return df.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(conn.sql(sql).fetchall())


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
