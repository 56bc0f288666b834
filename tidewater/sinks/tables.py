"""Table sinks: staging tables in the catalog and JDBC exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def staging_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the staging database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def replace_table(df: DataFrame, qualified_name: str, partition_by: Sequence[str] = (),
                  root: str | None = None) -> str:
    """Point the staging table ``database.table`` at exactly the rows of
    ``df``, whatever it held before.

    The rows go to a new folder of this run under ``root`` (default: the
    database folder); the table is then dropped and recreated over that
    folder as an external table.  Dropping an external table removes only
    its definition, so no earlier files are deleted and a reader of the old
    table keeps a consistent view.  A managed table of the same name is
    refused, since dropping it would delete its files.  Returns the folder.
    """
    if "." not in qualified_name:
        raise ValueError(f"qualify the table name with its database: {qualified_name!r}")
    spark = df.sparkSession
    database, table = qualified_name.split(".", 1)
    if spark.catalog.tableExists(qualified_name):
        kind = spark.catalog.getTable(qualified_name).tableType
        if kind.upper() != "EXTERNAL":
            raise RuntimeError(f"{qualified_name} is a {kind.lower()} table; not replacing it")
    if root is None:
        root = spark.catalog.getDatabase(database).locationUri
    folder = f"{root.rstrip('/')}/{table}/run-{uuid.uuid4().hex}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    columns = ", ".join(f"{_quoted(field.name)} {field.dataType.simpleString()}" for field in df.schema)
    parts = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {qualified_name} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {qualified_name}")
    return folder


def export_jdbc(df: DataFrame, url: str, table: str, columns: Sequence[str], writers: int = 10,
                properties: dict[str, str] | None = None, truncate_first: bool = False) -> int:
    """Insert ``columns`` of ``df`` into an existing SQL table.

    ``writers`` connections write in parallel.  The table is never created: a
    missing one fails before anything is written.  ``truncate_first`` empties the table first and
    keeps its definition, the idempotent load.  Returns the rows written.
    Appends are at-least-once: a retried task may insert its rows again.
    """
    options = {"url": url, "dbtable": table, "numPartitions": str(writers), **(properties or {})}
    df.sparkSession.read.format("jdbc").options(**options).load()
    written = Observation()
    rows = df.select(*columns).repartition(writers).observe(written, F.count(F.lit(1)).alias("rows"))
    if truncate_first:
        options["truncate"] = "true"
        mode = "overwrite"
    else:
        mode = "append"
    rows.write.format("jdbc").options(**options).mode(mode).save()
    return written.get["rows"]


def truncate_and_load(df: DataFrame, url: str, table: str, columns: Sequence[str], writers: int = 10,
                      properties: dict[str, str] | None = None) -> int:
    """Empty an existing SQL table and load ``df`` into it."""
    return export_jdbc(df, url, table, columns, writers, properties, truncate_first=True)
