"""Message traffic diagnostics: subscriptions, schema drift, heavy hitters and lateness."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    lit,
    map_entries,
    octet_length,
    struct,
    transform,
    when,
)

from milepost.functions.clock import seconds_between, utc_day
from milepost.functions.nulls import null_to_empty_array, null_to_zero
from milepost.functions.topics import matches_filter
from milepost.operators.summaries import LATENESS_SECONDS
from milepost.scale.joins import join_skewed
from milepost.scale.quantiles import quantile, rank_by_key
from milepost.scale.timeline import Timeline, max_before
from milepost.session import checkpoint
from milepost.sources import documents


def compute_subscription_traffic(
    messages: DataFrame, topic_filters: Sequence[str]
) -> DataFrame:
    """Compute traffic per wildcard subscription, evaluating filters once per distinct topic."""
    per_topic = messages.groupBy("topic").agg(
        count("*").alias("n"), F.sum(octet_length("payload")).alias("size")
    )

    def build_filter_totals(topic_filter: str) -> Column:
        is_match = matches_filter(col("topic"), topic_filter)
        return struct(
            lit(topic_filter).alias("topic_filter"),
            null_to_zero(F.sum(when(is_match, col("n")))).alias("n_messages"),
            count_if(is_match).alias("n_topics"),
            null_to_zero(F.sum(when(is_match, col("size")))).alias("payload_bytes"),
        )

    per_filter = array(*map(build_filter_totals, dict.fromkeys(topic_filters))).alias(
        "filters"
    )
    return per_topic.agg(per_filter).select(inline("filters"))


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per payload field and JSON type, up to two levels deep."""

    def describe_field(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), documents.json_type(value).alias("json_type"))

    def describe_with_children(entry: Column) -> Column:
        children = transform(
            map_entries(documents.members(entry["value"])),
            lambda child: describe_field(
                concat_ws(".", entry["key"], child["key"]), child["value"]
            ),
        )
        return concat(
            array(describe_field(entry["key"], entry["value"])),
            null_to_empty_array(children),
        )

    # Most payloads differ only in their values, so parse each distinct shape once.
    shape_counts = checkpoint(
        messages.groupBy(
            "topic", documents.blank_json_values("payload").alias("specimen")
        ).agg(count("*").alias("n"), F.min("seq").alias("seq"))
    )
    top_level = map_entries(documents.members(col("doc")))
    fields = array_distinct(flatten(transform(top_level, describe_with_children)))
    parsed_shapes = documents.with_document(
        shape_counts.select("specimen").distinct(), "specimen"
    )
    return (
        join_skewed(
            shape_counts,
            parsed_shapes.select("specimen", fields.alias("fields")),
            "specimen",
        )
        .select("topic", "n", "seq", inline_outer("fields"))
        .filter("path is not null")
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("n_messages"),
            count_distinct("topic").alias("n_topics"),
            F.min("seq").alias("first_seq"),
        )
    )


def find_heavy_hitter_topics(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find topics with at least ``min_share`` of a day's messages, using a fixed-size sketch.

    There are no false negatives, and no topic below half that share is reported. The frequent-items
    sketch is sized so that its worst-case error is well under a quarter of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    return (
        messages.groupBy(utc_day("ingest_ts").alias("utc_day"))
        .agg(
            expr(f"approx_top_k(topic, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("day_messages"),
        )
        .select(
            "utc_day", inline("top").alias("topic", "approx_messages"), "day_messages"
        )
        .filter(col("approx_messages") >= 0.75 * min_share * col("day_messages"))
    )


def compute_lateness_stats(
    telemetry: DataFrame, allowed_lateness_seconds: float = LATENESS_SECONDS
) -> DataFrame:
    """Compute per-device statistics on ingestion lag and out-of-order delay (disorder)."""
    reports = telemetry.select(
        "dev_id", "seq", "ts", seconds_between("ts", "ingest_ts").alias("lag")
    )
    arrival_timeline = Timeline(reports, ["dev_id"], ["seq"])
    with_max_ts = arrival_timeline.scan(reports, newest=max_before(col("ts")))
    disorder = greatest(seconds_between("ts", "newest"), lit(0.0))
    return (
        rank_by_key(with_max_ts, ["dev_id"], "lag", unique="seq", like=reports)
        .groupBy("dev_id")
        .agg(
            count("*").alias("n_reports"),
            count_if(disorder > 0).alias("n_out_of_order"),
            count_if(disorder > allowed_lateness_seconds).alias("n_late"),
            F.max(disorder).alias("max_disorder_s"),
            F.max("lag").alias("max_lag_s"),
            quantile("lag", 0.5).alias("median_lag_s"),
        )
    )
