"""Device and user registry maintenance and access audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.jobs import exports
from milepost.jobs import registry as jobs
from milepost.operators import access, registry
from milepost.session import new_scratch_path
from milepost.sources.inputs import load


def maintain_device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device registry after applying pending registrations, updates and deletes."""
    devices = load(spark, data_dir, "devices")
    changes = load(spark, data_dir, "registry_changes")
    return jobs.maintain_devices(
        devices, changes, new_scratch_path(spark, "devices")
    ).read()


def device_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each device, with the reports received while it was valid."""
    inputs = (
        load(spark, data_dir, name)
        for name in ("devices", "registry_changes", "telemetry")
    )
    return jobs.store_device_history(
        *inputs, new_scratch_path(spark, "device-history")
    ).read()


def maintain_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user accounts after applying pending inserts, updates and deletes."""
    accounts = load(spark, data_dir, "accounts")
    changes = load(spark, data_dir, "registry_changes")
    return jobs.maintain_accounts(
        accounts, changes, new_scratch_path(spark, "accounts")
    ).read()


def audit_topic_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic access decision, flagging grants based only on a substring match."""
    requests = load(spark, data_dir, "api_requests")
    accounts = load(spark, data_dir, "accounts")
    return access.audit_topic_access(requests, accounts)


def resolve_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each name used in a login attempt as a user, a device or unknown."""
    table_names = ("api_requests", "accounts", "devices")
    return access.resolve_principals(
        *(load(spark, data_dir, name) for name in table_names)
    )


def provision_device_endpoints(
    spark: SparkSession, data_dir: str, host: str = "broker.example"
) -> DataFrame:
    """Export and return each device's connection settings for plain and secure modes."""
    devices = load(spark, data_dir, "devices")
    return exports.export_endpoints(devices, new_scratch_path(spark, "endpoints"), host)


def device_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all device names and ids alphabetically for a dashboard's device picker."""
    return registry.build_device_directory(load(spark, data_dir, "devices"))


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registry record, if any, for each change log id and request log username."""
    devices = load(spark, data_dir, "devices")
    accounts = load(spark, data_dir, "accounts")
    changes = load(spark, data_dir, "registry_changes")
    usernames = load(spark, data_dir, "api_requests").select("username")
    device_cols = ("dev_id", "device_name", "device_type")
    account_cols = ("account_id", "username", "account_role")

    def get_target_ids(entity: str) -> DataFrame:
        return changes.filter(col("entity") == entity).select("target_id")

    lookups = {
        "device_id": registry.lookup(
            get_target_ids("device"), devices, "dev_id", device_cols
        ),
        "account_id": registry.lookup(
            get_target_ids("account"), accounts, "account_id", account_cols
        ),
        "account_name": registry.lookup(usernames, accounts, "username", account_cols),
    }
    labelled = (
        df.select(lit(name).alias("lookup"), "*") for name, df in lookups.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are unregistered, send no telemetry, or have changed type or name."""
    return registry.detect_registry_drift(
        load(spark, data_dir, "devices"), load(spark, data_dir, "telemetry")
    )
