"""Test harness for running a streaming job one input batch at a time and injecting failures."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from milepost.sources.files import Folder
from milepost.sources.landing import Landing
from milepost.sources.tables import Table
from milepost.streaming.runtime import Run, finish
from tests.rows import make_df, values


class JobEnvironment:
    """Landing zones, tables and a checkpoint for one job."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.run = Run(self.path("checkpoint"))

    def path(self, name: str = "table") -> str:
        return str(self.folder / name)

    def landing(self, name: str) -> Landing:
        return Landing(self.spark, self.path(name), name)

    def follow(self, name: str = "telemetry"):
        return self.landing(name).follow()

    def deliver(self, job: Callable, *rows: dict, name: str = "telemetry") -> None:
        self.landing(name).append(make_df(self.spark, name, rows))
        finish(job())

    def deliver_and_crash(
        self, job: Callable, table: str, after_commit: bool, *rows, **options
    ):
        """Crash the job just before or after it commits its write to ``table``, then restart it."""
        original_publish = Folder.publish_text

        def publish_with_failure(folder: Folder, name: str, text: str) -> None:
            is_target = folder.path.endswith(table)
            if after_commit or not is_target:
                original_publish(folder, name, text)
            if is_target:
                raise OSError("power cut")

        with self.monkeypatch.context() as patch:
            patch.setattr(Folder, "publish_text", publish_with_failure)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.deliver(job, *rows, **options)
        finish(job())

    def stored(self, *columns: str, table: str = "table") -> list:
        return values(Table(self.spark, self.path(table)).read(), *columns)
