"""The rolling weekly order extract.

Each run stages seven days of sales and of returns for one country, the
days from ``as_of - 8`` to ``as_of - 2`` inclusive, as two tables, then
exports both to SQL tables over JDBC.  The two extracts are never joined,
merged or deduplicated.  ``as_of`` is resolved once per run, so both
extracts use the same day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import load, use_utc, work_dir
from tidewater.sinks.tables import export_jdbc, replace_table, staging_database

UTC = dt.timezone.utc
# Run date of the bundled September 2025 order tables.
REPORT_DATE = dt.date(2025, 9, 15)
DEFAULT_COUNTRY = "US"
WINDOW_START_DAYS = 8
WINDOW_END_DAYS = 2
EXTRACT_SOURCES = {"sales": "sold_orders", "returns": "returned_orders"}
STAGING_TABLES = {"sales": "stg_sales_orders", "returns": "stg_return_orders"}


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The run date: ``as_of`` when given, else today's UTC date."""
    if as_of is None:
        return dt.datetime.now(UTC).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def day_range(as_of: dt.date | str | None, start_days: int = WINDOW_START_DAYS,
              end_days: int = WINDOW_END_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC instant range of the days ``as_of - start_days`` to
    ``as_of - end_days`` inclusive."""
    day = resolve_as_of(as_of)
    lo = dt.datetime.combine(day - dt.timedelta(days=start_days), dt.time(), UTC)
    hi = dt.datetime.combine(day - dt.timedelta(days=end_days - 1), dt.time(), UTC)
    return lo, hi


def rolling_days(df: DataFrame, as_of: dt.date | str | None, col: str = "dt",
                 start_days: int = WINDOW_START_DAYS, end_days: int = WINDOW_END_DAYS) -> DataFrame:
    """Rows whose UTC date of ``col`` lies in the run's seven days.

    Written as a range on the raw timestamp so that Parquet row groups are
    pruned by their statistics; a null time never matches.
    """
    lo, hi = day_range(as_of, start_days, end_days)
    return df.filter((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def weekly_extract(orders: DataFrame, as_of: dt.date | str | None, country: str | None = DEFAULT_COUNTRY,
                   columns: tuple[str, ...] = ("order_id", "dt")) -> DataFrame:
    """One country's orders of the run's seven days; ``country`` is compared
    exactly.  ``country=None`` keeps every non-null country and the country
    column."""
    rows = rolling_days(orders, as_of)
    if country is None:
        return rows.filter(F.col("country").isNotNull()).select("country", *columns)
    return rows.filter(F.col("country") == F.lit(country)).select(*columns)


def run_extract(spark: SparkSession, sources: dict[str, DataFrame], as_of: dt.date | str | None,
                country: str, database: str, location: str | None = None,
                jdbc_url: str | None = None, jdbc_tables: dict[str, str] | None = None,
                jdbc_properties: dict[str, str] | None = None, writers: int = 10) -> DataFrame:
    """Stage both extracts, then export them.

    The staging database is created if missing and every table name is
    qualified with it.  Exports start only after both tables are staged,
    and insert into existing SQL tables; any failure raises and stops the
    run, and nothing is rolled back.  Without ``jdbc_url`` only staging runs.
    Returns the staged rows labelled by extract.
    """
    day = resolve_as_of(as_of)
    staging_database(spark, database, location)
    staged = {}
    for extract, orders in sources.items():
        name = f"{database}.{STAGING_TABLES[extract]}"
        replace_table(weekly_extract(orders, day, country), name)
        staged[extract] = name
    if jdbc_url is not None:
        targets = jdbc_tables or {e: STAGING_TABLES[e] for e in staged}
        for extract, name in staged.items():
            export_jdbc(spark.table(name), jdbc_url, targets[extract], ["order_id", "dt"],
                        writers=writers, properties=jdbc_properties)
    parts = [spark.table(name).select(F.lit(extract).alias("extract"), "order_id", "dt")
             for extract, name in staged.items()]
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def export_differences(staged: DataFrame, target: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Rows that an SQL target lacks or holds too often after the export of ``staged``.

    Both have extract, order_id and dt.  Exports append and nothing is rolled
    back, so a row may be there any number of times: copies are counted on
    both sides, in one pass over the two together.  Target rows dated before
    the run's seven days belong to earlier runs and are ignored.
    """
    keys = ["extract", "order_id", "dt"]
    first_day, _ = day_range(as_of)
    recent = target.filter(F.col("dt") >= F.lit(first_day))
    both = staged.select(*keys, F.lit(1).alias("in_stage"), F.lit(0).alias("in_target")).union(
        recent.select(*keys, F.lit(0), F.lit(1)))
    counted = both.groupBy(*keys).agg(F.sum("in_stage").alias("staged"), F.sum("in_target").alias("loaded"))
    return counted.filter(F.col("staged") != F.col("loaded"))


def labelled_extracts(sources: dict[str, DataFrame], as_of: dt.date | str | None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The run's extracts as one table, labelled by extract."""
    parts = [weekly_extract(orders, as_of, country).select(F.lit(extract).alias("extract"), "order_id", "dt")
             for extract, orders in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def resent_rows(orders: DataFrame, first_run: dt.date, last_run: dt.date, country: str) -> DataFrame:
    """Rows exported and re-sent per daily run of an append export.

    A row dated d is exported by the runs d+2 .. d+8 and re-sent by all but
    the first of them.  Daily counts are spread to those seven runs (a
    bounded fan-out), so the work grows with the number of days, not with
    days x runs.
    """
    kept = orders.filter(F.col("dt").isNotNull() & (F.col("country") == F.lit(country)))
    daily = kept.groupBy(F.to_date("dt").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    fan = daily.withColumn("_lag", F.explode(F.sequence(F.lit(WINDOW_END_DAYS), F.lit(WINDOW_START_DAYS))))
    fan = fan.withColumn("as_of", F.date_add("_day", F.col("_lag")))
    per_run = fan.groupBy("as_of").agg(
        F.sum("_n").alias("exported"),
        F.sum(F.when(F.col("_lag") != WINDOW_END_DAYS, F.col("_n")).otherwise(0)).alias("resent"))
    runs = orders.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_run), F.lit(last_run))).alias("as_of"))
    joined = runs.join(per_run, "as_of", "left")
    return joined.select("as_of", F.coalesce("exported", F.lit(0)).cast("long").alias("exported"),
                         F.coalesce("resent", F.lit(0)).cast("long").alias("resent"))


# ---------------------------------------------------------------------------
# Jobs over the feed tables.


def _orders(spark: SparkSession, tables_dir: str, extract: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, EXTRACT_SOURCES[extract])


def sales_weekly_extract(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = REPORT_DATE,
                         country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's sales orders of the seven days ending two days before
    the run date."""
    return weekly_extract(_orders(spark, tables_dir, "sales"), as_of, country)


def returns_weekly_extract(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = REPORT_DATE,
                           country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's return orders of the same seven days."""
    return weekly_extract(_orders(spark, tables_dir, "returns"), as_of, country)


def stage_and_export_orders(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = REPORT_DATE,
                            country: str = DEFAULT_COUNTRY, jdbc_url: str | None = None,
                            jdbc_properties: dict[str, str] | None = None,
                            database: str = "order_staging", location: str | None = None) -> DataFrame:
    """The weekly extract run: stage both tables, export when a JDBC target
    is given, return the staged rows."""
    sources = {e: _orders(spark, tables_dir, e) for e in EXTRACT_SOURCES}
    location = location or work_dir(spark, "warehouse", fresh=True)
    return run_extract(spark, sources, as_of, country, database, location, jdbc_url=jdbc_url,
                       jdbc_properties=jdbc_properties)


def weekly_extract_all_countries(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date | str | None = REPORT_DATE,
                                 database: str = "order_staging_by_country",
                                 location: str | None = None) -> DataFrame:
    """Both extracts for every country at once, staged as tables
    partitioned by the exact country value.

    The folders are keyed by a copy of the country; the country itself
    stays in the data files, because folder names cannot hold every value
    exactly (an empty string would come back as null).
    """
    staging_database(spark, database, location or work_dir(spark, "warehouse", fresh=True))
    parts = []
    for extract in EXTRACT_SOURCES:
        rows = weekly_extract(_orders(spark, tables_dir, extract), as_of, country=None)
        name = f"{database}.{STAGING_TABLES[extract]}"
        replace_table(rows.withColumn("country_partition", F.col("country")), name,
                      partition_by=["country_partition"])
        staged = spark.table(name)
        parts.append(staged.select(F.lit(extract).alias("extract"), "country", "order_id", "dt"))
    return parts[0].unionByName(parts[1])


FIRST_RUN = dt.date(2025, 6, 10)
LAST_RUN = dt.date(2025, 10, 31)


def resent_order_rows(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows exported and re-sent by each daily append run, June to October."""
    parts = [resent_rows(_orders(spark, tables_dir, e), FIRST_RUN, LAST_RUN, country)
             .select("as_of", F.lit(e).alias("extract"), "exported", "resent") for e in EXTRACT_SOURCES]
    return parts[0].unionByName(parts[1])
