"""A copy of a table clustered on multiple columns, using data skipping instead of indexes."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, ge, le
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, struct

from milepost.scale.zorder import with_z_cell
from milepost.session import settings, get_shuffle_partitions
from milepost.sources.files import Folder
from milepost.sources.tables import READ_SETTINGS, WRITE_SETTINGS, Table


class ClusteredTable:
    """Z-ordered Parquet files with per-file min/max statistics in ``<path>/bounds``.

    A rewrite goes to a new directory and is committed once its statistics are stored, so an
    interrupted rewrite loses no data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._bounds = Table(spark, f"{self._folder.path}/bounds")

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._bounds.exists()

    def rewrite(self, df: DataFrame, columns: Sequence[str], max_files: int) -> None:
        """Overwrite the table with ``df`` in at most ``max_files`` files, adding ``file_no``."""
        df = with_z_cell(df.drop("file_no"), columns, max_files, "file_no")
        dir_name = self._folder.new_name("rows")
        path = f"{self._folder.path}/{dir_name}"
        num_partitions = min(max_files, get_shuffle_partitions(self.spark))
        partitioned_df = df.withColumn("z_cell", col("file_no")).repartitionById(
            num_partitions, "z_cell"
        )
        writer = partitioned_df.sortWithinPartitions(
            "z_cell", *columns
        ).write.partitionBy("z_cell")
        with settings(df.sparkSession, WRITE_SETTINGS | READ_SETTINGS):
            writer.option("maxRecordsPerFile", 0).parquet(path)
            written_df = df.sparkSession.read.schema(partitioned_df.schema).parquet(
                path
            )

        file_path = format_string(
            f"{dir_name}/z_cell=%d/%s", "z_cell", "_metadata.file_name"
        )
        bounds_df = written_df.groupBy(file_path.alias("file")).agg(
            count("*").alias("n_rows"),
            struct(*(F.min(column).alias(column) for column in columns)).alias("least"),
            struct(*(F.max(column).alias(column) for column in columns)).alias(
                "greatest"
            ),
            # Always null. Its type preserves the table schema even when there are no data files.
            lit(None).cast(written_df.drop("z_cell").schema).alias("row"),
        )
        self._bounds.replace(bounds_df)

    def read(self, **ranges: tuple[Any, Any]) -> DataFrame:
        """Read the rows where each named column is within its inclusive ``(min, max)`` range.

        None leaves that end unbounded. Files whose statistics rule out a match are skipped.
        """
        bounds_df, predicates = self._bounds.read(), [lit(True)]
        cluster_cols = bounds_df.select("least.*").columns
        for column, (lower, upper) in ranges.items():
            for stat_col, value, compare in ("greatest", lower, ge), (
                "least",
                upper,
                le,
            ):
                if value is not None:
                    predicates.append(compare(col(column), value))
                    if column in cluster_cols:
                        bounds_df = bounds_df.filter(
                            compare(col(stat_col)[column], value)
                        )
        paths = [
            f"{self._folder.path}/{row.file}"
            for row in bounds_df.select("file").collect()
        ]
        with settings(self.spark, READ_SETTINGS):
            df = self.spark.read.schema(bounds_df.schema["row"].dataType).parquet(
                *paths
            )
        return df.filter(reduce(and_, predicates))
