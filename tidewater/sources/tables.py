"""Table sources: lookup files, warehouse tables and incremental JDBC reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A file holding one JSON array, one row per element.  Multi-line JSON
    is read as a whole file per task, which suits small lookup files."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file with a header row, quoted fields and TRUE/FALSE flags."""
    return spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"').csv(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


class MarkStore:
    """Saved high-water marks of incremental reads, kept in a shared folder.

    Each save appends one row (source, mark); a mark only grows, so the
    current mark of a source is its greatest saved value.  Nothing is ever
    overwritten, and a save written by a failed run is simply superseded.
    """

    SCHEMA = "source string, mark bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load(self, source: str):
        try:
            saved = self.spark.read.schema(self.SCHEMA).json(self.folder)
        except Exception as exc:  # the folder does not exist before the first save
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return saved.filter(F.col("source") == source).agg(F.max("mark")).first()[0]

    def save(self, source: str, mark) -> None:
        if mark is None:
            return
        row = self.spark.createDataFrame([(source, int(mark))], self.SCHEMA)
        row.coalesce(1).write.mode("append").json(self.folder)


def rows_after(df: DataFrame, column: str, after) -> DataFrame:
    """Rows whose incrementing ``column`` exceeds the mark (all when None).
    Updates at or below the mark, deletions and late lower ids are never
    seen: this is incrementing mode, not change capture."""
    return df if after is None else df.filter(F.col(column) > F.lit(after))


def next_mark(rows: DataFrame, column: str, after):
    """Greatest value of ``column`` in ``rows``, or ``after`` when empty."""
    top = rows.agg(F.max(column)).first()[0]
    return after if top is None else top


def read_jdbc_increment(spark: SparkSession, url: str, table: str, column: str, after: int | None,
                        partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a SQL table whose integer ``column`` exceeds the mark ``after``
    (all when None), read in ``partitions`` parallel ranges.

    The database first names the least and greatest new value.  The read is
    bound by them, so rows that arrive meanwhile wait for the next increment
    and a retried task reads the same rows again.  ``ingest_increment`` then
    writes the rows and saves the mark.
    """
    source = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    newer = "" if after is None else f" WHERE {column} > {after}"
    low, high = source.option("query", f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}{newer}").load().first()
    if high is None:  # Nothing new: an empty range keeps the table's columns.
        low, high = 1, 0
    rows = f"(SELECT * FROM {table} WHERE {column} BETWEEN {low} AND {high}) increment"
    source = spark.read.format("jdbc").option("url", url).options(**(properties or {})).option("dbtable", rows)
    if high > low:
        source = (source.option("partitionColumn", column).option("lowerBound", str(low))
                  .option("upperBound", str(high)).option("numPartitions", str(partitions)))
    return source.load()


def ingest_increment(rows: DataFrame, column: str, after, write, marks: MarkStore, source: str):
    """Write the rows above the mark with ``write(df)``, then advance the
    mark.  A crash between the two repeats rows on the next run, which a
    downstream latest-wins merge absorbs."""
    increment = rows_after(rows, column, after)
    mark = next_mark(increment, column, after)
    write(increment)
    marks.save(source, mark)
    return mark
