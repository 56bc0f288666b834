"""Service-call feed jobs.

The feed is a topic of UTF-8 JSON messages, one call per message, delivered
at least once and partly late.  Every job decodes it the same way
(``decode_calls``) and works from the typed rows.  The hourly count counts
distinct (crime type, disposition, call time) triples per clock hour and
labels them with the radio-code description.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import strict_timestamp, window_bounds
from tidewater.operators.relational import latest_by_key, preceding_max
from tidewater.schemas import CALL_FIELDS, CALL_TIME_FORMAT, CALL_TOPIC, DISPOSITION_CODE_SCHEMA
from tidewater.session import load, use_utc
from tidewater.sources.tables import read_json_array

TRIPLE = ["original_crime_type_name", "disposition", "call_date_time"]
# Order in which the messages of a call were received.
CALL_ORDER = ["timestamp", "partition", "offset"]
DEFAULT_DELAY = "10 minutes"
DEFAULT_WINDOW = "60 minutes"
MESSAGES_PER_TRIGGER = 200

# Every field is read as text; call_date_time is parsed afterwards so that a
# bad date only nulls that field.  The extra field marks the end of a message.


def _parse_schema(fields: Sequence[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in [*fields, "_end"]]))


def _parsed(messages: DataFrame, fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    text = F.col("value").cast("string")
    # Spark's parser stops after the first value of a text.  Read as an array
    # with a marker behind it, a text passes only if it is exactly one object.
    # The marker is the text's digest, so no text can hold its own.
    marker = F.md5("value")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), marker, F.lit('"}]')), _parse_schema(fields),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    ok = (F.is_valid_utf8(text) & (F.size("_all") == 2) & F.col("_j").isNotNull()
          & (F.get("_all", F.lit(1))["_end"] == marker))
    # The parse runs inside a generator (one output row per message): the
    # optimizer does not push filters on a generator's output below it, so
    # each value is parsed once instead of once per predicate and column.
    once = messages.select("*", F.explode(F.array(parsed)).alias("_all")).withColumn("_j", F.get("_all", F.lit(0)))
    return once.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def decode_calls(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset"),
                 fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Typed call rows from call messages, with the envelope columns ``keep``.

    A message decodes when its value is valid UTF-8 holding one JSON object.
    Unknown fields are ignored, missing or null fields are null, strings are
    kept exactly, and call_date_time is a UTC timestamp only when written as
    yyyy-MM-ddTHH:mm:ss.SSS.  Messages that do not decode give no row; see
    ``call_rejects``.  ``fields`` narrows the columns extracted; the whole
    text is still checked, so the same messages decode.
    """
    fields = [n for n in CALL_FIELDS if n in fields]
    columns = [strict_timestamp(F.col("_j.call_date_time")).alias(n) if n == "call_date_time"
               else F.col(f"_j.{n}").alias(n) for n in fields]
    return _parsed(messages, fields).filter(F.col("_ok")).select(*keep, *columns)


def well_formed_calls(messages: DataFrame) -> DataFrame:
    """The messages that ``decode_calls`` decodes, as they came."""
    return _parsed(messages, []).filter(F.col("_ok")).select(*messages.columns)


def call_rejects(messages: DataFrame) -> DataFrame:
    """The messages ``decode_calls`` skips, envelope unchanged: null value,
    invalid UTF-8, invalid JSON, or JSON that is not an object."""
    return _parsed(messages).filter(~F.col("_ok")).select("topic", "partition", "offset", "timestamp", "value")


def encode_calls(calls: DataFrame, topic: str) -> DataFrame:
    """Call rows as JSON messages on ``topic``: all fourteen fields, nulls
    written as null, call_date_time in the decoder's layout, no key."""
    value = F.to_json(F.struct(*CALL_FIELDS),
                      {"ignoreNullFields": "false", "timestampFormat": CALL_TIME_FORMAT})
    return calls.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode(value, "UTF-8").alias("value"))


def publish_calls(transport, calls: DataFrame, topic: str) -> None:
    """Publish typed call rows (from a table or a JSON array file read with
    the call schema) to ``topic`` in one bulk write."""
    transport.write(encode_calls(calls, topic), topic)


def distinct_triples(decoded: DataFrame, columns: Sequence[str] = TRIPLE) -> DataFrame:
    """Distinct (type, disposition, time) combinations; null is a value.
    The call id is deliberately not part of the key."""
    return decoded.select(*columns).distinct()


def hourly_triple_counts(decoded: DataFrame, keys: Sequence[str] = ("original_crime_type_name", "disposition"),
                         time_col: str = "call_date_time", size: str = DEFAULT_WINDOW,
                         delay: str | None = None) -> DataFrame:
    """Distinct triples counted per key and tumbling window.

    Shared by the batch job and the stream.  With ``delay`` a watermark is
    set first and the dedup key holds the window column, so both the dedup
    state and the window state are evicted once the watermark passes the
    window end, while a late but still-open duplicate is still caught.
    """
    keys = list(keys)
    rows = decoded.filter(F.col(time_col).isNotNull())
    if delay is not None:
        rows = rows.withWatermark(time_col, delay)
    rows = rows.select(*keys, F.window(time_col, size).alias("window"),
                       F.unix_micros(time_col).alias("_t"))
    unique = rows.dropDuplicates([*keys, "window", "_t"])
    return unique.groupBy("window", *keys).agg(F.count(F.lit(1)).alias("count"))


def label_counts(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Inner-join counts to the code table on the exact disposition code.

    Null and unknown codes vanish; two codes sharing a description stay
    separate rows.
    """
    lookup = codes.select(F.col("disposition_code").alias("disposition"), "description")
    joined = counts.join(lookup, "disposition", "inner")
    return joined.select(*window_bounds("window"), "original_crime_type_name", "description", "count")


def hourly_call_counts_from(messages: DataFrame, codes: DataFrame, delay: str | None = None) -> DataFrame:
    """The hourly call count over a message DataFrame (batch or stream)."""
    return label_counts(hourly_triple_counts(decode_calls(messages, keep=(), fields=TRIPLE), delay=delay), codes)


def run_hourly_call_counts(spark: SparkSession, transport, codes_file: str, output: str,
                           topic: str = CALL_TOPIC) -> DataFrame:
    """The batch run of the hourly count: read the call topic from its
    earliest offset, the radio codes from their JSON-array file, and write
    every result row to ``output``, a folder that must not exist yet."""
    use_utc(spark)
    codes = read_json_array(spark, codes_file, DISPOSITION_CODE_SCHEMA)
    result = hourly_call_counts_from(transport.read(spark, topic=topic, schema=None), codes)
    result.write.parquet(output)
    return spark.read.parquet(output)


def unlabelled_dispositions(decoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Dispositions no code matches exactly, with the decoded calls carrying
    each; aggregated before the anti-join, so only distinct values meet the
    lookup."""
    per_value = decoded.groupBy("disposition").agg(F.count(F.lit(1)).alias("calls"))
    lookup = codes.select(F.col("disposition_code").alias("disposition"))
    return per_value.join(lookup, "disposition", "left_anti")


def type_variants(decoded: DataFrame) -> DataFrame:
    """Crime type names that differ only in case or surrounding blanks,
    each variant with its decoded calls.  Such variants split one type over
    several rows of the hourly count."""
    named = decoded.filter(F.col("original_crime_type_name").isNotNull())
    norm = F.lower(F.trim(F.col("original_crime_type_name")))
    per_variant = named.groupBy(norm.alias("normalized_type"), F.col("original_crime_type_name").alias("variant")) \
        .agg(F.count(F.lit(1)).alias("calls"))
    shared = (per_variant.groupBy("normalized_type").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select("normalized_type"))
    return per_variant.join(shared, "normalized_type", "left_semi")


def batch_numbers(decoded: DataFrame, per_trigger: int = MESSAGES_PER_TRIGGER) -> DataFrame:
    """Micro-batch number of each message when a stream reads at most
    ``per_trigger`` offsets of each partition per trigger from the start."""
    return decoded.withColumn("_batch", F.floor(F.col("offset") / F.lit(per_trigger)).cast("long"))


def late_rows(decoded: DataFrame, per_trigger: int = MESSAGES_PER_TRIGGER, delay: str = DEFAULT_DELAY,
              size: str = DEFAULT_WINDOW, time_col: str = "call_date_time") -> DataFrame:
    """Decoded rows with their window end and the watermark of their batch,
    and a flag telling whether the stream drops them as late."""
    numbered = batch_numbers(decoded.filter(F.col(time_col).isNotNull()), per_trigger)
    # One row per batch.  They are computed once and kept, as the running
    # maximum reads them twice; the feed is read here and for the join only.
    maxima = numbered.groupBy("_batch").agg(F.max(time_col).alias("_max")).checkpoint()
    scanned = preceding_max(maxima, [], "_batch", "_max", "_seen")
    marks = scanned.select("_batch", (F.col("_seen") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    tagged = numbered.join(marks, "_batch", "left")
    window_end = F.window(time_col, size).end
    return (tagged.withColumn("window_end", window_end)
            .withColumn("_late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))))


def replay_hourly_call_counts(messages: DataFrame, codes: DataFrame,
                              per_trigger: int = MESSAGES_PER_TRIGGER, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Backfill of the streamed hourly count in one batch job: the rows the
    stream emits when it reads the feed ``per_trigger`` offsets per trigger.

    Late rows are dropped, windows are counted as in the stream, and only
    windows that the final watermark has closed are kept.
    """
    decoded = decode_calls(messages)
    rows = late_rows(decoded, per_trigger, delay).filter(~F.col("_late"))
    final_mark = decoded.agg(F.max("call_date_time") - F.expr(f"INTERVAL {delay}")).scalar()
    counts = hourly_triple_counts(rows.select(*TRIPLE))
    closed = counts.filter(F.col("window.end") <= final_mark)
    return label_counts(closed, codes)


# ---------------------------------------------------------------------------
# Jobs over the feed tables.  Each takes (spark, tables_dir).


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "call_messages")


def decode_call_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable call message as a typed row with its feed position."""
    return decode_calls(_messages(spark, tables_dir))


def call_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call messages that cannot be decoded, envelope unchanged."""
    return call_rejects(_messages(spark, tables_dir))


def distinct_call_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (crime type, disposition, call time) over decoded calls."""
    return distinct_triples(decode_calls(_messages(spark, tables_dir), keep=(), fields=TRIPLE))


def hourly_counts_by_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct-triple counts per crime type and raw disposition,
    before the lookup, so unknown and null codes stay visible."""
    counts = hourly_triple_counts(decode_calls(_messages(spark, tables_dir), keep=(), fields=TRIPLE))
    return counts.select(*window_bounds("window"), "original_crime_type_name", "disposition", "count")


def hourly_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct calls per crime type, labelled with the disposition
    description, over the whole feed."""
    messages = _messages(spark, tables_dir)
    return hourly_call_counts_from(messages, load(spark, tables_dir, "disposition_codes"))


def calls_without_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispositions the code table cannot label and the calls they lose."""
    decoded = decode_calls(_messages(spark, tables_dir), keep=(), fields=["disposition"])
    return unlabelled_dispositions(decoded, load(spark, tables_dir, "disposition_codes"))


def latest_call_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last message received per crime id, by (broker time, partition, offset)."""
    decoded = decode_calls(_messages(spark, tables_dir), keep=CALL_ORDER)
    values = ["original_crime_type_name", "call_date_time", "disposition", "address",
              "address_type", "common_location", "partition", "offset"]
    return latest_by_key(decoded.filter(F.col("crime_id").isNotNull()), "crime_id", CALL_ORDER, values=values)


# HLL sketch size, log2 of the register count: about 0.4% standard error.
SKETCH_LG_K = 16


def approx_hourly_distinct_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct crime ids per clock hour.

    One mergeable HLL sketch per hour, built map-side and unioned after
    the shuffle, so no id list is ever gathered.  The sketch keeps exact
    coupon lists while an hour is small and switches to 2^16 registers
    (about 0.4% standard error) when it grows.  Sketches skip empty text, so
    ids are counted with a character before them.
    """
    decoded = decode_calls(_messages(spark, tables_dir), keep=(), fields=["crime_id", "call_date_time"])
    rows = decoded.filter(F.col("call_date_time").isNotNull() & F.col("crime_id").isNotNull())
    per_hour = rows.groupBy(F.window("call_date_time", DEFAULT_WINDOW).alias("w")).agg(
        F.hll_sketch_agg(F.concat(F.lit("#"), "crime_id"), SKETCH_LG_K).alias("sketch"))
    return per_hour.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           F.hll_sketch_estimate("sketch").cast("double").alias("distinct_calls"))


def call_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily message counts and approximate 50/90/99% quantiles of how long
    after the call each message reached the broker, in seconds."""
    decoded = decode_calls(_messages(spark, tables_dir), keep=("timestamp",), fields=["call_date_time"])
    rows = decoded.filter(F.col("call_date_time").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("call_date_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], 10000)
    daily = rows.groupBy(F.to_date("call_date_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return daily.select("call_date", "messages", F.col("q")[0].alias("p50_delay_s"),
                        F.col("q")[1].alias("p90_delay_s"), F.col("q")[2].alias("p99_delay_s"))


def late_call_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded calls that the streamed hourly count ignores as late."""
    decoded = decode_calls(_messages(spark, tables_dir), fields=["crime_id", "call_date_time"])
    rows = late_rows(decoded).filter(F.col("_late"))
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("call_date_time")) / F.lit(1_000_000))
    return rows.select("topic", "partition", "offset", "crime_id", "call_date_time", "window_end",
                       lateness.alias("lateness_seconds"))


def call_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime type spellings that the exact-text counts keep apart."""
    decoded = decode_calls(_messages(spark, tables_dir), keep=(), fields=["original_crime_type_name"])
    return type_variants(decoded)


REPLAY_TOPIC = "muni.police.service_calls.replay"


def publish_call_messages(spark: SparkSession, tables_dir: str, topic: str = REPLAY_TOPIC) -> DataFrame:
    """Decoded calls re-encoded as JSON messages for a replay topic."""
    return encode_calls(decode_calls(_messages(spark, tables_dir), keep=()), topic)
