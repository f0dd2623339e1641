"""Audits of the broker's access checks, replayed over the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_distinct, lit, split, when

from milepost.functions.nulls import is_true, null_to_empty_string
from milepost.scale.joins import join_skewed


def resolve_principals(
    requests: DataFrame, accounts: DataFrame, devices: DataFrame
) -> DataFrame:
    """Classify each username that tried to log in as user, device or unknown, in that order."""
    logins = (
        requests.filter(col("endpoint") == "auth/user")
        .groupBy(null_to_empty_string("username").alias("username"))
        .agg(
            count_distinct("request_id").alias("n_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    logins = _flag_known_usernames(logins, accounts.select("username"), "is_user")
    logins = _flag_known_usernames(logins, devices.select("dev_id"), "is_device")
    principal = (
        when(col("username") == "", "unknown")
        .when(col("is_user"), "user")
        .when(col("is_device"), "device")
        .otherwise("unknown")
    )
    return logins.select(
        "username", principal.alias("principal"), "n_requests", "first_ts", "last_ts"
    )


def audit_topic_access(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the verdict of each topic check and flag grants based only on a substring match.

    Users may access any topic; other principals may access any topic containing their username.
    This lets ``dev-1`` access the topics of ``dev-10``; ``loose_grant`` marks such cases.
    """
    username = col("username")
    topic = col("routing_key")
    topic_requests = (
        requests.filter(col("endpoint") == "auth/topic")
        .select(
            "request_id",
            *(null_to_empty_string(c).alias(c) for c in ("username", "routing_key"))
        )
        .distinct()
    )
    is_user = col("is_user")
    allowed = is_user | topic.contains(username)
    exact_match = (username != "") & array_contains(split(topic, "[./]"), username)
    return _flag_known_usernames(
        topic_requests, accounts.select("username"), "is_user"
    ).select(
        "request_id",
        "username",
        "routing_key",
        "is_user",
        when(allowed, "allow").otherwise("deny").alias("verdict"),
        exact_match.alias("exact_match"),
        (allowed & ~is_user & ~exact_match).alias("loose_grant"),
    )


def _flag_known_usernames(
    df: DataFrame, usernames: DataFrame, flag_col: str
) -> DataFrame:
    lookup_df = usernames.toDF("username").distinct().withColumn(flag_col, lit(True))
    return join_skewed(df, lookup_df, "username", "left").withColumn(
        flag_col, is_true(flag_col)
    )
