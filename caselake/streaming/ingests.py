"""Failed ingest calls, found by matching the stream of calls with the stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.session import path_exists
from caselake.sources.raw_zone import batch_timestamp

ERROR_SCHEMA = "attempt_id bigint, timestamp string, error string, source string"

#: The time that ends a stream: later than any call or file.
_END = "TIMESTAMP'9999-01-01 00:00:00Z'"

#: How far rows of one stream may be out of order.
_DISORDER = "1 minute"


def watch_ingests(calls: DataFrame, files: DataFrame, job_dir: str, allowance: str = "1 hour", ended: bool = False) -> None:
    """Append one record to the error log for each call that failed or whose file didn't land in time.

    ``calls`` (attempt_id, started_at, source, error, landed_path) and ``files`` (path, landed_at) are
    streams in the order of their times; either may run ahead. A call that failed, or names no file,
    is reported at once; a missing file once both streams have passed the call's ``allowance``. Takes
    what both streams have now and stops; a later run goes on from there, and the log in
    ``{job_dir}/errors`` gets each record once. Only a run with new rows of both streams can tell that
    time has passed. With ``ended`` nothing more will come, so calls still
    waiting for their file are reported too; calls that arrive after that are not watched.
    """
    spark, job = calls.sparkSession, job_dir.rstrip("/")
    ends = f"{job}/ends"
    if not path_exists(spark, ends):
        spark.createDataFrame([], "at timestamp").write.parquet(ends)
    # A row at the end of time lets the watermark pass every call. Both streams get it from this folder.
    end = spark.readStream.schema("at timestamp").parquet(ends)

    calls = calls.select("attempt_id", "started_at", "source", "error", "landed_path")
    failed = calls.filter(F.col("error").isNotNull() | F.col("landed_path").isNull())
    waiting = (calls.filter(F.col("error").isNull() & F.col("landed_path").isNotNull())
               .unionByName(end.select(F.col("at").alias("started_at"), F.lit("").alias("landed_path")), allowMissingColumns=True)
               .withWatermark("started_at", _DISORDER))
    landed = (files.select("path", "landed_at")
              .unionByName(end.select(F.lit("").alias("path"), F.col("at").alias("landed_at")))
              .withWatermark("landed_at", _DISORDER))
    in_time = F.expr(f"landed_at BETWEEN started_at AND started_at + INTERVAL {allowance}")
    missing = (waiting.join(landed, (F.col("landed_path") == F.col("path")) & in_time, "left")
               .filter(F.col("path").isNull() & (F.col("started_at") < F.expr(_END))))
    errors = failed.unionByName(missing.select(failed.columns)).select(
        "attempt_id", batch_timestamp(F.col("started_at")).alias("timestamp"),
        F.coalesce("error", F.lit("file not found")).alias("error"), "source")

    def run() -> None:
        (errors.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
         .option("checkpointLocation", f"{job}/checkpoint").start(f"{job}/errors").awaitTermination())

    run()
    if ended:
        spark.sql(f"SELECT {_END} AS at").write.mode("append").parquet(ends)
        run()


def read_ingest_errors(spark: SparkSession, job_dir: str) -> DataFrame:
    """The error log of ``watch_ingests``."""
    return spark.read.schema(ERROR_SCHEMA).parquet(f"{job_dir.rstrip('/')}/errors")
