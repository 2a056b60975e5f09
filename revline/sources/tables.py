"""Reading tables: Parquet folders, any Spark source, and database queries over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, source: str, format: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Every row and column of one table, unordered.

    ``source`` is a path for file formats, or a catalog table name when
    ``format`` is ``"table"``. Connector jars and credentials are the caller's.
    """
    if format == "table":
        return spark.table(source)
    return spark.read.format(format).options(**(options or {})).load(source)


def scan_query(spark: SparkSession, url: str, query: str,
               options: dict[str, str] | None = None,
               partition_column: str | None = None,
               lower_bound: int | str | None = None,
               upper_bound: int | str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """The result of a query that the database runs, read over JDBC.

    Without ``partition_column`` the database returns the result through one
    connection. With it, the query becomes a derived table split into
    ``num_partitions`` ranges of that column, read in parallel by executors.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(options or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (reader.option("dbtable", f"({query}) revline_src")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
            .load())


def cache_series(df: DataFrame) -> DataFrame:
    """Keep a loaded series for reuse across parameter changes; the caller unpersists it."""
    return df.persist()


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row; reads at most one row."""
    return not df.isEmpty()


def has_rows_frame(df: DataFrame) -> DataFrame:
    """One row, ``has_rows boolean``: the same gate as a DataFrame, for use inside plans."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))
