"""Audits of the call jobs: fields that the declared schema hides, and
published hourly counts that late calls have left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import strict_timestamp, window_bounds
from tidewater.plans.calls import DEFAULT_DELAY, TRIPLE, decode_calls, hourly_triple_counts, well_formed_calls
from tidewater.schemas import CALL_FIELDS
from tidewater.session import load, setting, use_utc
from tidewater.streaming.state import StateTable

HOUR_KEYS = ["start", "end", "original_crime_type_name", "disposition"]


def field_drift(messages: DataFrame) -> DataFrame:
    """One row per field that a call message carries or the schema declares.

    texts, nulls and others count the messages by kind of value, missing those
    without the field; unreadable counts the call times that decode to null.
    first_at and last_at are the broker times between which the field was
    seen.  Only messages that decode are looked at; of a field given twice in
    one message the last value counts.
    """
    spark = messages.sparkSession
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = well_formed_calls(messages).select("timestamp", F.try_parse_json(F.col("value").cast("string")).alias("call"))
        fields = parsed.lateralJoin(spark.tvf.variant_explode_outer(F.col("call").outer()))
        kind = F.schema_of_variant("value")
        text = kind == "STRING"
        broken = text & (F.col("key") == "call_date_time") & strict_timestamp(F.col("value").cast("string")).isNull()
        # A row per field, kept before the setting goes.  Each message has one first field, or one row without any.
        seen = fields.groupBy(F.col("key").alias("field")).agg(
            F.count_if(text).alias("texts"), F.count_if(kind == "VOID").alias("nulls"), F.count("key").alias("present"),
            F.count_if(broken).alias("unreadable"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("messages")).checkpoint()
    total = seen.agg(F.coalesce(F.sum("messages"), F.lit(0))).scalar()
    declared = spark.range(1).select(F.explode(F.lit(CALL_FIELDS)).alias("field"), F.lit(True).alias("declared"))
    both = seen.where("field is not null").join(declared, "field", "full")
    count = lambda name: F.coalesce(name, F.lit(0))
    return both.select(
        "field", F.coalesce("declared", F.lit(False)).alias("declared"), count("texts").alias("texts"), count("nulls").alias("nulls"),
        (count("present") - count("texts") - count("nulls")).alias("others"), (total - count("present")).alias("missing"),
        count("unreadable").alias("unreadable"), "first_at", "last_at")


def published_counts(path: str) -> StateTable:
    """The stored table of hourly counts by crime type and raw disposition.  An hour's count only grows."""
    return StateTable(path, HOUR_KEYS, ["count"], schema="start string, end string, original_crime_type_name string, "
                                                         "disposition string, count bigint")


def correct_published_counts(decoded: DataFrame, codes: DataFrame, published: StateTable, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Bring the published counts up to the complete ones and return what was wrong.

    The stream publishes an hour once, when the watermark closes it, and
    ignores later calls.  Hours that are closed by now are counted anew over
    the whole feed; where the stored count is lower, or there is none, the
    complete count is written to the table.  Running it again changes nothing.
    """
    spark = decoded.sparkSession
    closed = decoded.agg(F.max("call_date_time") - F.expr(f"INTERVAL {delay}")).scalar()
    known = F.col("disposition").isNotNull()
    complete = hourly_triple_counts(decoded.select(*TRIPLE).where(known)).where(F.col("window.end") <= closed)
    complete = complete.join(codes.select(F.col("disposition_code").alias("disposition")), "disposition", "left_semi")
    both = published.read(spark).select(*HOUR_KEYS, F.col("count").alias("published"), F.lit(0).cast("bigint").alias("complete")).union(
        complete.select(*window_bounds("window"), "original_crime_type_name", "disposition", F.lit(0), "count"))
    compared = both.groupBy(*HOUR_KEYS).agg(F.sum("published").alias("published"), F.sum("complete").alias("complete"))
    # Kept, since the table that it is compared with changes now.
    wrong = compared.where("published < complete").checkpoint()
    published.writer()(wrong.select(*HOUR_KEYS, F.col("complete").alias("count")), 0)
    return wrong


def call_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the call messages beside the declared call schema."""
    use_utc(spark)
    return field_drift(load(spark, tables_dir, "call_messages"))
