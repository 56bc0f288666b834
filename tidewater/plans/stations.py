"""Station dimension and route jobs over the stop table.

The stop table has two rows (one per direction) per station and line, with
boolean line flags.  The status board keys stations by (line, station_id);
routes order a line's stations by their position along it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import line_of, slug
from tidewater.operators.graph import hop_distances
from tidewater.operators.relational import first_by_key, latest_by_key
from tidewater.schemas import ARRIVAL_TOPIC_PREFIX, LINES
from tidewater.session import child_folders, load, use_utc
from tidewater.sources.tables import ingest_increment

STATION_COLUMNS = ["station_id", "station_name", "order", "line"]


def station_records(stops: DataFrame, strict: bool = False) -> DataFrame:
    """One station record per stop row, as the stop transform publishes it:
    station id, name, order and the line of the first true flag.  With
    ``strict`` rows with no true flag are dropped instead of labelled green."""
    records = stops.select("stop_id", "station_id", "station_name", "order",
                           line_of(strict=strict).alias("line"))
    return records.filter(F.col("line").isNotNull()) if strict else records


def station_dimension_from(stops: DataFrame, strict: bool = False, keep_stop_id: bool = False) -> DataFrame:
    """One row per (line, station_id); the row with the greatest stop_id
    wins, as the last write of a stream read in stop_id order."""
    latest = latest_by_key(station_records(stops, strict), ["line", "station_id"], "stop_id",
                           values=["station_name", "order"], keep_order=keep_stop_id)
    cols = ["station_id", "station_name", "order", "line"] + (["stop_id"] if keep_stop_id else [])
    return latest.select(*cols)


def merge_stations(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert station records into a stored dimension keyed by
    (line, station_id): the record with the greater stop_id wins, new keys are
    inserted, nothing is deleted.  Merging the same increment again changes
    nothing.  Both inputs carry line, station_id, station_name, order, stop_id.
    """
    cols = ["line", "station_id", "station_name", "order", "stop_id"]
    both = stored.select(*cols).unionByName(increment.select(*cols))
    return latest_by_key(both, ["line", "station_id"], "stop_id", values=["station_name", "order"],
                         keep_order=True).select(*cols)


def stop_lines(stops: DataFrame) -> DataFrame:
    """Stop rows exploded to every line whose flag is true (null is false);
    a row with no true flag is on no line."""
    lines = F.filter(F.array(*[F.when(F.coalesce(F.col(n), F.lit(False)), F.lit(n)) for n in LINES]),
                     lambda x: x.isNotNull())
    return stops.withColumn("line", F.explode(lines))


def route_stations(stops: DataFrame) -> DataFrame:
    """Each line's stations, each from its first stop row by (order, stop_id)."""
    return first_by_key(stop_lines(stops), ["line", "station_id"], ["order", "stop_id"],
                        values=["station_name", "order"])


def with_neighbours(route: DataFrame, key: str, rank_by: list[str], neighbour: str = "station_id") -> DataFrame:
    """0-based position along each line and the neighbour before (a) and
    after (b).  A window per line: its size is the line's station count."""
    w = Window.partitionBy("line").orderBy(*rank_by)
    return (route.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("a_station_id", F.lag(neighbour).over(w))
            .withColumn("b_station_id", F.lead(neighbour).over(w)))


def route_topology_from(stops: DataFrame) -> DataFrame:
    route = route_stations(stops)
    ranked = with_neighbours(route, "station_id", ["order", "station_id"])
    return ranked.select("line", "station_id", "station_name", "order", "position",
                         "a_station_id", "b_station_id")


def route_topology_by_name_from(stops: DataFrame) -> DataFrame:
    first = first_by_key(stop_lines(stops), ["line", "station_name"], ["order", "stop_id"],
                         values=["station_id", "order", "stop_id"])
    ranked = with_neighbours(first, "station_name", ["order", "stop_id"])
    return ranked.select("line", "station_name", "station_id", "order", "position",
                         "a_station_id", "b_station_id")


def route_edges(stops: DataFrame) -> DataFrame:
    """Undirected edges between neighbouring stations of every route."""
    route = route_topology_from(stops)
    return route.filter(F.col("b_station_id").isNotNull()).select(
        F.col("station_id").alias("src"), F.col("b_station_id").alias("dst"))


def hop_distances_from(stops: DataFrame) -> DataFrame:
    """Fewest hops between connected stations; a station on several lines
    is one node, so changing lines is free."""
    hops = hop_distances(route_edges(stops))
    return hops.select(F.col("source").cast("int").alias("from_station_id"),
                       F.col("target").cast("int").alias("to_station_id"), "hops")


def station_topics_from(stops: DataFrame) -> DataFrame:
    named = stops.filter(F.col("station_name").isNotNull()).select("station_id", "station_name").distinct()
    s = slug("station_name")
    return named.select("station_id", "station_name", s.alias("slug"),
                        F.concat(F.lit(ARRIVAL_TOPIC_PREFIX), s).alias("topic"))


def station_name_conflicts_from(stops: DataFrame) -> DataFrame:
    named = stops.filter(F.col("station_name").isNotNull()).select(
        "station_id", "station_name", slug("station_name").alias("slug"))
    per_station = (named.groupBy("station_id").agg(F.count_distinct("station_name").alias("variants"))
                   .filter(F.col("variants") > 1)
                   .select(F.lit("names_per_station").alias("kind"),
                           F.col("station_id").cast("string").alias("subject"), "variants"))
    per_name = (named.groupBy("station_name").agg(F.count_distinct("station_id").alias("variants"))
                .filter(F.col("variants") > 1)
                .select(F.lit("stations_per_name").alias("kind"), F.col("station_name").alias("subject"),
                        "variants"))
    per_slug = (named.groupBy("slug").agg(F.count_distinct("station_id").alias("variants"))
                .filter(F.col("variants") > 1)
                .select(F.lit("stations_per_slug").alias("kind"), F.col("slug").alias("subject"), "variants"))
    return per_station.unionByName(per_name).unionByName(per_slug)


def profile_misses_from(stops: DataFrame, profiles: DataFrame) -> DataFrame:
    flagged = stops.filter(F.coalesce("red", F.lit(False)) | F.coalesce("blue", F.lit(False))
                           | F.coalesce("green", F.lit(False)))
    named = latest_by_key(flagged, "station_id", "stop_id", values=["station_name"])
    return named.join(profiles.select("station_id"), "station_id", "left_anti")


def stop_increment(stops: DataFrame, after: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows with stop_id above the saved mark, and the new mark as a one-row
    DataFrame (the greatest stop_id returned, or ``after`` when none)."""
    rows = stops if after is None else stops.filter(F.col("stop_id") > F.lit(after))
    mark = rows.agg(F.coalesce(F.max("stop_id"), F.lit(after).cast("int")).alias("mark"))
    return rows, mark


def dimension_versions(spark: SparkSession, dimension_root: str) -> tuple[str | None, int]:
    """Folder of the newest finished version of the dimension, and the next free number."""
    numbers = {int(name.removeprefix("version-")): done
               for name, done in child_folders(spark, dimension_root).items() if name.startswith("version-")}
    newest = max((n for n, done in numbers.items() if done), default=None)
    return (None if newest is None else f"{dimension_root}/version-{newest}"), max(numbers, default=-1) + 1


def ingest_stations(spark: SparkSession, source: DataFrame, marks, dimension_root: str,
                    transport=None, topic: str = "transit.stations.transformed") -> int:
    """One run of the stop ingest: read the stop rows above the saved mark,
    publish their station records as JSON (when a transport is given),
    merge them into the newest version of the dimension and write the next;
    the mark is saved after the write.  Returns the new mark.

    Each version is a new folder, so a reader of the previous version is
    never disturbed.  After a crash the next run merges the same increment
    again, which leaves the same dimension.
    """
    cols = ["line", "station_id", "station_name", "order", "stop_id"]
    previous, number = dimension_versions(spark, dimension_root)

    def write(increment: DataFrame) -> None:
        records = station_records(increment)
        if transport is not None:
            value = F.encode(F.to_json(F.struct(*STATION_COLUMNS)), "UTF-8")
            transport.write(records.select(F.lit(None).cast("binary").alias("key"), value.alias("value")), topic)
        stored = (spark.read.parquet(previous).select(*cols) if previous
                  else spark.createDataFrame([], "line string, station_id int, station_name string, "
                                                 "order int, stop_id int"))
        merge_stations(stored, records).write.parquet(f"{dimension_root}/version-{number}")

    return ingest_increment(source, "stop_id", marks.load("transit_stops"), write, marks, "transit_stops")


# ---------------------------------------------------------------------------
# Jobs over the feed tables.


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "transit_stops")


def station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension of the board, green default kept."""
    return station_dimension_from(_stops(spark, tables_dir))


def station_dimension_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension leaving out stop rows with no true flag."""
    return station_dimension_from(_stops(spark, tables_dir), strict=True)


def station_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unkeyed per-stop station records of the stop transform."""
    return station_records(_stops(spark, tables_dir)).select(*STATION_COLUMNS)


def route_topology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and neighbours of every station on each line's route."""
    return route_topology_from(_stops(spark, tables_dir))


def route_topology_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with stations deduplicated by exact name."""
    return route_topology_by_name_from(_stops(spark, tables_dir))


def station_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival topic of each (station_id, station_name)."""
    return station_topics_from(_stops(spark, tables_dir))


def station_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest station-to-station hops across the whole network."""
    return hop_distances_from(_stops(spark, tables_dir))


def station_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names that do not identify stations."""
    return station_name_conflicts_from(_stops(spark, tables_dir))


def ridership_profile_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated stations without a ridership profile."""
    return profile_misses_from(_stops(spark, tables_dir), load(spark, tables_dir, "ridership_profiles"))


def incremental_stop_ingest(spark: SparkSession, tables_dir: str, after: int | None = None) -> DataFrame:
    """Stop rows above the saved mark (all rows when there is none)."""
    rows, _ = stop_increment(_stops(spark, tables_dir), after)
    return rows
