"""Partitioned Parquet tables with atomic writes.

Overwriting Parquet in place loses rows if a job fails midway. Instead, every write is a regular
partitioned append whose last partition column identifies the write. The data becomes visible once
its commit file exists::

    <table>/utc_day=2025-03-08/utc_hour=7/bucket=3/write=0000000002-<id>-<slots>/part-...parquet
    <table>/_current/0000000002.json

A read is a plain scan of the active (committed and not superseded) directories. A table supports
any number of readers and one writer at a time: if two writes overlap, the later one fails.
"""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict
from datetime import date
from posixpath import basename, dirname, join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, struct
from pyspark.sql.types import StructType

from milepost.session import checkpoint, settings
from milepost.sources.commits import Commit, CommitLog
from milepost.sources.files import Folder
from milepost.sources.footprint import Footprint
from milepost.sources.layouts import Layout

# A write leaves an empty marker file in each partition where it supersedes rows, so that a reader
# listing only that partition still discovers the commit.
_ENTRY_PATTERN = re.compile(
    r"(?P<kind>write=|_mark-)(?P<write>(?P<number>\d+)-\w+)-?(?P<mask>\w*)"
)
WRITE_SETTINGS = {
    # Unlike Spark's default, this encoding has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Even a small batch writes one file per partition, so spread the write across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.variant.writeShredding.enabled": "true",
    "spark.sql.variant.inferShreddingSchema": "true",
}
READ_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}


class Step(NamedTuple):
    """Idempotency key for a write, such as a micro-batch. A table commits each step only once."""

    writer: str
    number: int


class Table:
    """A table stored at ``path``, created on first write.

    ``layout`` applies to a new table; an existing one keeps the layout of its last write.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._commits = CommitLog(self._folder)
        self._superseded: tuple[Collection[str], ...] = ()
        self.layout = layout
        self._latest()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Table":
        """Open the table at ``path``, raising ``FileNotFoundError`` if it does not exist."""
        table = cls(spark, path)
        if not table.exists():
            raise FileNotFoundError(f"no table at {path}")
        return table

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.latest().number > 0

    def days_written(self) -> list[date]:
        """Return the dates of all day partitions, active or not, without listing their contents."""
        return list(map(_parse_partition_date, self._folder.find("utc_day=*")))

    def days(self) -> list[date]:
        """Return the partition dates that currently contain rows."""
        return sorted(
            set(map(_parse_partition_date, self._of_days(self.days_written())))
        )

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the partition dates that ``df`` would be written to."""
        return [row[0] for row in df.select(self.layout.day()).distinct().collect()]

    def last_step(self, writer_id: str) -> int | None:
        """Return the number of the last step committed by ``writer_id``."""
        return self._commits.latest().steps.get(writer_id)

    def has(self, step: Step | None) -> bool:
        """Return whether ``step`` is already committed."""
        last_committed = self.last_step(step.writer) if step else None
        return last_committed is not None and last_committed >= step.number

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``days``.

        Time-series tables also expose their day and bucket partition columns.
        """
        df = self._scan(self._of_days(days)).drop("write", "utc_hour")
        return df if self.layout.time else df.drop(*self.layout.levels())

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows in the partitions and time slots of ``df``.

        The ``is_latest`` column flags rows from the most recent write.
        """
        latest_write_id = self._latest().write
        footprint = Footprint(df, self.layout)
        existing_df = self._scan(self._meeting(footprint)).filter(
            footprint.time_filter()
        )
        return existing_df.withColumn(
            "is_latest", col("write").startswith(latest_write_id)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        keys_df = df.select(*self.layout.key).distinct()
        return (
            self.near(df)
            .join(keys_df, keys_df.columns, "semi")
            .select(*self._schema().names)
        )

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append rows without checking keys. Hourly tables scan the input's timestamps first."""
        if not self.has(step):
            self._commit(self._latest(), Footprint(df, self.layout).placed(df), step)

    def append_new(self, df: DataFrame, step: Step | None = None) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.has(step):
            return
        base_commit = self._latest()
        key_cols = list(self.layout.key)
        df = checkpoint(df) if base_commit.number or self.layout.hourly else df
        footprint = Footprint(df, self.layout)
        if base_commit.number and (folders := self._meeting(footprint)):
            matched_df = (
                self._scan(folders)
                .filter(footprint.time_filter())
                .join(df, key_cols, "semi")
            )
            df = df.join(matched_df, key_cols, "anti").select(*df.columns)
        self._commit(base_commit, footprint.placed(df), step)

    def upsert(
        self,
        df: DataFrame,
        step: Step | None = None,
        retracted: DataFrame | None = None,
    ) -> None:
        """Delete the ``retracted`` keys and upsert ``df`` by key.

        Only directories containing an affected key are rewritten. Time-series tables write the
        unchanged rows separately, so that a stream which keeps updating its latest rows does not
        copy the unchanged ones again.
        """
        key_cols = list(self.layout.key)
        partition_cols = list(self.layout.levels())
        if not key_cols:
            raise ValueError(f"the table at {self.path} has no key to upsert on")
        if self.has(step):
            return
        base_commit = self._latest()
        df = checkpoint(df) if base_commit.number or self.layout.hourly else df
        changes_df = df if retracted is None else df.unionByName(retracted, True)
        footprint = Footprint(changes_df, self.layout)
        affected_dirs = self._meeting(footprint) if base_commit.number else []
        # A device bucket is always rewritten in full, so it remains a single directory.
        if affected_dirs and not self.layout.is_per_device():
            matched_df = (
                self._scan(affected_dirs)
                .filter(footprint.time_filter())
                .join(changes_df, key_cols, "semi")
            )
            template = "/".join(f"{name}={{}}" for name in (*partition_cols, "write"))
            affected_dirs = [
                template.format(*row)
                for row in matched_df[*partition_cols, "write"].distinct().collect()
            ]
        df = footprint.placed(df)
        if affected_dirs:
            existing_df = self._scan(affected_dirs)
            existing_df = (
                existing_df
                if retracted is None
                else existing_df.join(retracted, key_cols, "anti")
            )
            df = self._merged(existing_df, df)
        self._commit(base_commit, df, step, lambda _: affected_dirs)

    def replace(self, df: DataFrame, step: Step | None = None) -> None:
        """Overwrite the day partitions in ``df``, or the whole table if not partitioned by day."""

        def get_overwritten_dirs(write_id: str) -> list[str]:
            new_dirs = self._folder.find(join(self._pattern(), f"write={write_id}*"))
            return self._of_days(
                set(map(_parse_partition_date, new_dirs)) if self.layout.time else None
            )

        if not self.has(step):
            base_commit = self._latest()
            self._commit(
                base_commit,
                Footprint(df, self.layout).placed(df),
                step,
                get_overwritten_dirs,
            )

    def rebucket(self) -> None:
        """Rewrite a per-device table with a bucket count suited to the current fleet size."""
        base_commit = self._latest()
        folders = self._of_days(None)
        if not self.layout.is_per_device():
            raise ValueError(f"the table at {self.path} is not divided by device alone")
        df = self._scan(folders).drop("bucket", "write")
        self.layout = self.layout.for_fleet(df.count())
        self._commit(
            base_commit, Footprint(df, self.layout).placed(df), None, lambda _: folders
        )

    def drop_days(self, days: Collection[date], step: Step | None = None) -> None:
        """Drop whole day partitions without rewriting the others."""
        base_commit = self._latest()
        dropped_dirs = self._of_days(days)
        if dropped_dirs or step:
            self._commit(base_commit, None, step, lambda _: dropped_dirs)

    def reclaim(self) -> list[str]:
        """Vacuum directories that the table no longer references.

        Only directories written by this program are deleted. The remaining paths are returned so
        that the storage owner can delete them once no reader needs them.
        """
        # Writes numbered after the latest commit may still be in progress.
        latest_commit = self._commits.latest()
        folders = self._folder.find(join(self._pattern(), "write=*"))
        candidate_dirs = {
            folder
            for folder in folders
            if int(_parse_entry(folder)["number"]) <= latest_commit.number
        }
        unused_dirs = sorted(candidate_dirs - set(self._of_days(None)))
        return [
            f"{self.path}/{name}"
            for name in unused_dirs
            if not self._folder.remove_own(name)
        ]

    def _latest(self) -> Commit:
        """Return the latest commit and adopt its layout, as the table may have been rebucketed."""
        commit = self._commits.latest()
        self.layout = Layout(**commit.layout) if commit.layout else self.layout
        return commit

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        mask_expr = "split_part(write, '-', 3) || '-kept'" if self.layout.time else "''"
        key_cols, existing_df = list(self.layout.key), existing_df.withColumn(
            "_mask", expr(mask_expr)
        )
        if not self.layout.keep:
            return (
                existing_df.join(updates_df, key_cols, "anti")
                .select(*updates_df.columns)
                .union(updates_df)
            )
        old_df, new_df = (
            df.select(*key_cols, struct(*updates_df.columns).alias(name))
            for name, df in {"_old": existing_df, "_new": updates_df}.items()
        )
        joined_df = old_df.join(new_df, key_cols, "full")
        versions_df = joined_df.selectExpr(
            "coalesce(_old, _new) as first", "coalesce(_new, _old) as last"
        )
        version_by_col = {
            name: "first" if name in self.layout.keep else "last"
            for name in updates_df.columns
        }
        return versions_df.select(
            *(f"{version}.{name}" for name, version in version_by_col.items())
        )

    def _commit(
        self,
        base_commit: Commit,
        partitioned_df: DataFrame | None,
        step: Step | None,
        get_superseded_dirs: Callable[[str], list[str]] = lambda write_id: [],
    ) -> None:
        """Write the rows and publish a commit; fail if ``base_commit`` is no longer the latest."""
        write_id = self._folder.new_name(f"{base_commit.number + 1:010d}")
        schema = (
            base_commit.schema
            if partitioned_df is None
            else self._save(partitioned_df, write_id)
        )
        superseded_dirs = get_superseded_dirs(write_id)
        steps = base_commit.steps | dict([step] if step else [])
        markers = {
            join(dirname(folder), f"_mark-{write_id}") for folder in superseded_dirs
        }
        for marker in markers:
            self._folder.create(marker)
        layout = asdict(self.layout)
        self._commits.publish(
            Commit(
                base_commit.number + 1, write_id, schema, layout, steps, superseded_dirs
            )
        )
        # Cleanup lags by one commit so that readers of the previous version can finish. A marker
        # must not be deleted before the directories it supersedes.
        for names in self._superseded:
            if not all([self._folder.remove_own(name) for name in names]):
                break
        self._superseded = superseded_dirs, markers

    def _save(self, partitioned_df: DataFrame, write_id: str) -> dict:
        """Write the data files and return their schema.

        Rebalancing coalesces small partitions into few files and splits skewed ones.
        """
        partition_cols = [*self.layout.levels(), "write"]
        df = partitioned_df.withColumn(
            "write", concat_ws("-", lit(write_id), "_mask")
        ).drop("_mask")
        if self.layout.levels():
            sort_cols = [
                name for name in ("dev_id", self.layout.time) if name in df.columns
            ]
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *sort_cols
            )
        writer = df.write.format(self.layout.file_format).options(
            **self.layout.options()
        )
        with settings(df.sparkSession, WRITE_SETTINGS):
            writer.partitionBy(*partition_cols).mode("append").save(self.path)
        return df.drop(*partition_cols).schema.jsonValue()

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(self._commits.latest().schema)

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        for name, data_type in {**self.layout.levels(), "write": "string"}.items():
            schema.add(name, data_type)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self.layout.file_format).options(
            **self.layout.options()
        )
        with settings(self.spark, READ_SETTINGS):
            paths = [f"{self.path}/{folder}" for folder in folders]
            return reader.schema(schema).option("basePath", self.path).load(paths)

    def _pattern(self, day: date | str = "*") -> str:
        return "/".join(
            f"{n}={day if n == 'utc_day' else '*'}" for n in self.layout.levels()
        )

    def _of_days(self, days: Collection[date] | None) -> list[str]:
        return self._live(map(self._pattern, ["*"] if days is None else set(days)))

    def _meeting(self, footprint: Footprint) -> list[str]:
        partitions = footprint.partitions()
        return self._live(
            partitions, lambda f: footprint.meets(dirname(f), _parse_entry(f)["mask"])
        )

    def _live(self, partitions: Iterable[str], predicate: Callable = bool) -> list[str]:
        """Return the active directories in ``partitions``, without listing any other partition."""
        latest_version = self._commits.latest().number

        def find_commit(entry: str) -> Commit | None:
            version = int(_parse_entry(entry)["number"])
            write_id = _parse_entry(entry)["write"]
            commit = (
                self._commits.numbered(version)
                if version <= latest_version
                else Commit()
            )
            return commit if commit.write == write_id else None

        entries = list(
            filter(_parse_entry, self._folder.find(*(join(p, "*") for p in partitions)))
        )
        markers = {
            basename(entry)
            for entry in entries
            if _parse_entry(entry)["kind"] == "_mark-"
        }
        superseded_dirs = {
            name
            for commit in map(find_commit, markers)
            if commit
            for name in commit.retired
        }
        folders = (entry for entry in entries if basename(entry) not in markers)
        return [
            f
            for f in folders
            if f not in superseded_dirs and predicate(f) and find_commit(f)
        ]


def _parse_entry(entry: str) -> re.Match | None:
    return _ENTRY_PATTERN.match(basename(entry))


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.removeprefix("utc_day=").partition("/")[0])
