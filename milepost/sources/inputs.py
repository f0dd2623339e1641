"""Readers for landed files and registry exports, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import INPUT_SCHEMAS


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input ``name`` from ``data_dir``."""
    return read(spark, f"{data_dir}/{name}.parquet", name)


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`load`, but repartition if needed to parallelize JSON parsing.

    JSON compresses so well that a file which Spark reads as one split can be slow to parse.
    """
    df = load(spark, data_dir, name)
    return ensure_parallelism(df, df.columns[0])


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise do not shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int
) -> DataFrame:
    """Stream the input ``name`` from ``data_dir`` in micro-batches of about ``max_bytes``."""
    # A streaming source only accepts a single file as a glob, so use one with a single alternative.
    return follow(spark, f"{data_dir}/{{{name}.parquet}}", name, max_bytes=max_bytes)


def read(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files at ``path`` with the schema of the input ``name``, ignoring extra columns."""
    return spark.read.schema(INPUT_SCHEMAS[name]).format(file_format).load(path)


def follow(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream files at or under ``path`` with the schema of the input ``name``, oldest first.

    Each micro-batch reads all new files unless ``max_bytes`` is set. Leave it unset for jobs that
    depend on row order, because files that landed together may end up in different micro-batches.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).format(file_format)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.option("recursiveFileLookup", True).load(path)
