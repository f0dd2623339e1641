"""Landing directories that pass one job's output to another job's streaming source."""

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import INPUT_SCHEMAS
from milepost.sources import inputs
from milepost.sources.files import Folder
from milepost.sources.tables import Step


class Landing:
    """A directory that receives batches of the input ``name``.

    Each batch is written to a hidden staging directory and then renamed, so a streaming reader
    sees it atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, path)
        self.path = self._folder.create()

    def has(self, step: Step | None) -> bool:
        """Return whether the batch for ``step`` has been published."""
        return step is not None and self._folder.holds(self._delivery(step))

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Publish ``df`` as a batch, unless ``step`` has already been published."""
        if self.has(step):
            return
        staging_dir = self._folder.new_name(".draft")
        df.write.parquet(f"{self.path}/{staging_dir}")
        self._folder.rename(
            staging_dir, self._delivery(step) if step else self._folder.new_name("rows")
        )

    def stage(
        self, df: DataFrame, partition_col: str, rows_per_file: int
    ) -> dict[int, str]:
        """Stage one hidden batch per integer value of ``partition_col``, for :meth:`release`."""
        staging_dir = self._folder.new_name(".draft")
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(partition_col).parquet(f"{self.path}/{staging_dir}")
        partition_dirs = (
            name
            for name in self._folder.names(staging_dir)
            if name.startswith(f"{partition_col}=")
        )
        return {
            int(name.removeprefix(f"{partition_col}=")): f"{staging_dir}/{name}"
            for name in partition_dirs
        }

    def release(self, staging_dir: str) -> None:
        """Publish a staged batch."""
        self._folder.rename(staging_dir, self._folder.new_name("rows"))

    def read(self, *extra_cols: str) -> DataFrame:
        """Read all published batches, adding ``extra_cols`` ("name type" strings) to the schema."""
        reader = self.spark.read.schema(
            ", ".join([INPUT_SCHEMAS[self.name], *extra_cols])
        )
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def follow(self) -> DataFrame:
        """Read the published batches as a stream."""
        return inputs.follow(self.spark, self.path, self.name)

    @staticmethod
    def _delivery(step: Step) -> str:
        return f"batch-{step.writer}-{step.number}"
