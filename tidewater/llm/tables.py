"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import remove_finished, setting, work_dir


def _write(df: DataFrame, name: str) -> str:
    path = work_dir(df.sparkSession, "llm", name, fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    What follows reads the files, so a lost executor costs a re-read and not a recomputation,
    and several readers see the same rows. An empty frame keeps its columns.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


class Scratch:
    """Large intermediate tables of one operator, deleted once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like `stored`; the shuffle files go as soon as the table is written."""
        with setting(self._spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            path = _write(df, name)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the tables; what was made of them must be written by now."""
        for table in tables:
            remove_finished(self._spark, self._paths.pop(table))

    def tables(self) -> list[DataFrame]:
        """The tables that are still there."""
        return list(self._paths)

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all tables but these."""
        self.drop(*[table for table in self._paths if not any(table is kept for kept in tables)])
