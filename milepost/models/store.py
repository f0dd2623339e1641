"""JSON persistence for fitted model parameters."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from milepost.sources.files import Folder

_SIGNIFICANT_DIGITS = 7


class JsonPersistenceMixin:
    """Mixin that saves and loads a dataclass of numeric parameters as ``parameters.json``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        Folder(spark, path).publish_text(
            "parameters.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(Folder(spark, path).read_text("parameters.json")))


def repeatable(number: float) -> float:
    """Round to fixed significant digits to remove noise from distributed summation order."""
    return float(f"{number:.{_SIGNIFICANT_DIGITS}g}")
