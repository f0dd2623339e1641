"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without inlining an expensive expression into filters.

    The optimizer cannot push a predicate below the explode that produces its column.
    """
    # The value goes first because Spark 4.1 miscounts the columns that follow a pruned struct.
    staged = rows.select(value.alias("_value"), "*")
    return staged.withColumn(name, explode(array("_value"))).drop("_value")
