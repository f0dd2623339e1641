"""Helpers that replace nulls with default values."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def null_to_empty_string(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_true(flag: Column | str) -> Column:
    """Return a boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def null_to_empty_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())
