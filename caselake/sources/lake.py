"""Parquet and CSV tables of the trusted and refined zones, and catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Parquet folder, with partition columns recovered from folder names."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols=("año", "mes"), mode: str = "errorifexists") -> None:
    """Write a table laid out by partition columns.

    Rows are first rebalanced by the partition columns, so each (year, month) is written by
    a few tasks and the file count stays near the data size, not tasks x months.
    An existing table is kept (the write fails) unless the caller passes ``mode='overwrite'``,
    which replaces it statically: every earlier partition is removed, not just those written.
    """
    cols = list(partition_cols)
    (df.hint("rebalance", *[F.col(c) for c in cols]).write.mode(mode).partitionBy(*cols).parquet(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned Parquet table (vector and array columns included); an existing
    table is replaced only when the caller passes ``mode='overwrite'``."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder, a header line in every part; an existing folder is replaced only
    when the caller passes ``mode='overwrite'``."""
    df.write.mode(mode).option("header", True).csv(path)


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet",
                   schema=None, header: bool | None = None, partitioned: bool = False) -> DataFrame:
    """Make files a named SQL table (Parquet, CSV, JSON or any installed format).

    A partitioned table has its partitions recovered, or it would read no rows.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    options = {}
    if header is not None:
        options["header"] = str(bool(header)).lower()
    spark.catalog.createTable(name, path=path, source=source, schema=schema, **options)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def save_clustered(df: DataFrame, name: str, buckets: int, bucket_cols, partition_cols=(), sort_cols=(),
                   path: str | None = None) -> None:
    """Save a bucketed (clustered) copy as a catalog table, so joins and aggregates on the
    bucket columns read co-located data without a shuffle. With ``path`` the table's files
    live there (an external table); an existing table of that name is kept (the save fails)."""
    w = df.write.mode("errorifexists").format("parquet")
    if path:
        w = w.option("path", path)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w = w.bucketBy(buckets, *bucket_cols)
    if sort_cols:
        w = w.sortBy(*sort_cols)
    w.saveAsTable(name)


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[F.col(c) for c in cols])


#: Stands for NULL in published CSV files: a private-use character, as texts may hold any other.
CSV_NULL = "\ue000"

#: CSV that gives back every text as it was: quotes are doubled, backslashes mean themselves, line
#: breaks and outer spaces stay, and NULL differs from an empty text.
CSV_DIALECT = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST",
}


def publish_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None,
                  partition_cols=(), source: str = "csv", options: dict | None = None) -> DataFrame:
    """Make a folder of files a SQL table that analysts can query by ``name``.

    CSV files are read in ``CSV_DIALECT`` unless ``options`` are given. Without a ``schema`` it is
    detected from the files. Publishing under a name again replaces the table, so none of its
    earlier rows stay; the earlier files are kept. The table has the columns of ``schema``, those
    that partition it last.
    """
    options = dict(CSV_DIALECT if options is None and source == "csv" else options or {})
    if schema is None:
        schema = spark.read.format(source).options(inferSchema="true", **options).load(path).schema
    columns = [f for f in schema if f.name not in partition_cols] + [schema[c] for c in partition_cols]
    quoted = lambda names: ", ".join(f"`{c}`" for c in names)
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in columns)}) USING {source}"
              + (f" OPTIONS ({', '.join(f'{text(k)} {text(v)}' for k, v in options.items())})" if options else "")
              + (f" PARTITIONED BY ({quoted(partition_cols)})" if partition_cols else "")
              + f" LOCATION {text(path)}")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_publishable_csv(df: DataFrame, path: str, partition_cols=()) -> None:
    """Write a new folder of CSV files in ``CSV_DIALECT``, laid out by ``partition_cols``."""
    keys = [F.col(c) for c in partition_cols]
    rows = df.hint("rebalance", *keys) if keys else df
    rows.write.options(**CSV_DIALECT).partitionBy(*partition_cols).csv(path)
