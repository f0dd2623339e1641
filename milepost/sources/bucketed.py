"""Tables bucketed by device, which Spark's planner can join without a shuffle.

Bucket IDs are encoded in the file names. Reading a directory registers it in the session catalog
as an external bucketed table, so no metastore is required.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from milepost.functions.clock import utc_day
from milepost.session import settings
from milepost.sources.files import Folder
from milepost.sources.layouts import DEVICE_BUCKETS
from milepost.sources.tables import WRITE_SETTINGS

_SCHEMA_FILE = "_schema.json"


def write_bucketed(df: DataFrame, path: str, partition_ts: Column | str = "ts") -> None:
    """Write a new table partitioned by the UTC day of ``partition_ts`` and bucketed by device.

    Buckets are sorted by device and time. The schema file is written last, so the output of an
    interrupted write cannot be read.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    bucket = pmod(F.hash("dev_id"), lit(DEVICE_BUCKETS))
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    partitioned_df = df.withColumns(
        {"utc_day": utc_day(partition_ts), "_bucket": bucket}
    )
    partitioned_df = partitioned_df.hint("rebalance", "utc_day", "_bucket").drop(
        "_bucket"
    )
    writer = partitioned_df.write.partitionBy("utc_day").option("path", folder.uri())
    writer = writer.bucketBy(DEVICE_BUCKETS, "dev_id").sortBy("dev_id", "ts")
    with settings(spark, WRITE_SETTINGS):
        writer.saveAsTable(get_catalog_table_name(folder), "parquet")
    folder.publish_text(_SCHEMA_FILE, partitioned_df.schema.json())


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in this or another session."""
    folder = Folder(spark, path)
    if not folder.holds(_SCHEMA_FILE):
        raise FileNotFoundError(f"no bucketed table at {path}")
    table_name = get_catalog_table_name(folder)
    if not spark.catalog.tableExists(table_name):
        schema_ddl = (
            StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
            .toNullable()
            .toDDL()
        )
        location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""create table {table_name} ({schema_ddl}) using parquet partitioned by (utc_day)
            clustered by (dev_id) sorted by (dev_id, ts) into {DEVICE_BUCKETS} buckets
            location '{location}'"""
        )
        spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)


def get_catalog_table_name(folder: Folder) -> str:
    """Return the session catalog table name for ``folder``."""
    return f"milepost_{hashlib.sha256(folder.uri().encode()).hexdigest()[:32]}"
