"""Pack document chunks into as few training sequences as possible, without splitting any chunk.

Packing is solved globally on the corpus's length histogram, whose row count is bounded by the
sequence capacity (see ``packing_plan``). Spark then ranks the chunks and joins them to the plan.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from milepost.llm.frames import with_rank
from milepost.llm.packing_plan import Placement, find_best_plan
from milepost.session import checkpoint_to_parquet


def pack_pieces(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to chunks from ``tokens.tokenize_and_chunk``.

    Requires only ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns
    are passed through, but existing ``sequence_id`` or ``offset`` columns are overwritten. Chunks
    of equal length are placed in id order. Duplicate rows are placed separately, so a document
    sampled twice by a mix is packed twice.
    """
    checkpointed = checkpoint_to_parquet(chunks.select(struct("*").alias("row")))
    histogram = dict(checkpointed.groupBy("row.length").count().collect())
    plan = [placement._asdict() for placement in find_best_plan(histogram, capacity)]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements = chunks.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))

    ranked = with_rank(checkpointed, desc("row.length"), "row.doc_id", "row.piece")
    join_condition = (
        "row.length = length and rank >= first_rank and rank < first_rank + count"
    )
    packed_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + (rank - first_rank) div each"))
        .withField("offset", expr("first_offset + (rank - first_rank) % each * length"))
    )
    joined = ranked.join(broadcast(placements), expr(join_condition))
    return joined.select(packed_row.alias("row")).select("row.*")


def number_copies(packed: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to distinguish rows sharing ``doc_id`` and ``piece``."""
    window = Window.partitionBy("doc_id", "piece").orderBy("sequence_id", "offset")
    copy_index = (row_number().over(window) - 1).alias("copy")
    return packed.drop("copy").select(copy_index, "*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and chunk ``lengths``, in order."""
    chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.withColumns({"ids": ids, "lengths": col("pieces.length")}).drop(
        "pieces"
    )
