"""Broker topics, wildcard subscriptions and connection names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
)

# Devices publish to j/data/<dev_id>/<tag>; ingest forwards to j-data-<dev_id>-<tag>.
DEVICE_TOPIC_ROOT = "j/data"
DEVICE_TOPIC_FILTER = "j/data/+/+"
STREAM_TOPIC_PATTERN = "j-data-.*"


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Check whether ``topic`` matches an MQTT topic filter.

    ``+`` matches one level and a trailing ``#`` matches zero or more. Topics that
    start with ``$`` never match filters that start with a wildcard.
    """
    levels = topic_filter.split("/")
    if "#" in levels[:-1]:
        raise ValueError(f"'#' must be the last level of a filter: {topic_filter!r}")
    system_topic_guard = r"(?!\$)" if levels[0] in ("+", "#") else ""
    suffix_pattern = ""
    if levels[-1] == "#":
        levels.pop()
        suffix_pattern = "(/.*)?" if levels else ".*"
    prefix_pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in levels
    )
    return matches_pattern(topic, system_topic_guard + prefix_pattern + suffix_pattern)


def matches_pattern(topic: Column, pattern: str) -> Column:
    """Check whether ``topic`` fully matches a regular expression, as in a Kafka subscription."""
    return topic.rlike(rf"(?s)\A(?:{pattern})\z")


def device_topic(dev_id: Column | str, tag: Column | str) -> Column:
    """Build the broker topic for a device and tag."""
    return concat_ws("/", lit(DEVICE_TOPIC_ROOT), dev_id, tag)


def stream_topic(topic: Column | str) -> Column:
    """Map a broker topic to the log topic its messages are forwarded to."""
    return translate(topic, "/", "-")


def is_valid_topic(topic: Column) -> Column:
    """Check whether a topic name meets Kafka's character and length limits."""
    return matches_pattern(topic, "[A-Za-z0-9._-]{1,249}")


def connection_ip(name: Column | str, side: str = "right") -> Column:
    """Extract the host from one side of a connection name ``a:1 -> b:2``, or '' if malformed."""
    endpoints = split(name, "->")
    endpoint = regexp_replace(
        get(endpoints, ("left", "right").index(side)), r"(?U)\A\s+|\s+\z", ""
    )
    return when(size(endpoints) == 2, substring_index(endpoint, ":", 1)).otherwise("")
