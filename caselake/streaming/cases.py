"""Streaming jobs: running counts, a current-state table, a watermarked weekly count and a
control log of landed files.

Every job keeps its progress and state in a checkpoint folder, so a stopped query resumes
where it left off. Sinks are exactly-once: running counts are written per micro-batch id
(a replayed batch rewrites identical rows, and readers take each key's row from the
latest batch), the state table commits versions, and the weekly counts use the file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselake.operators.clean import valid_cases
from caselake.plans import jobs
from caselake.schemas import RAW_CASE_SCHEMA
from caselake.session import path_exists


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    schema=RAW_CASE_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Raw case records as a stream of files, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def running_valid_counts(raw_stream: DataFrame, keys: dict, sink_dir: str, checkpoint_dir: str,
                         count_name: str = "cases", run_ts=None, available_now: bool = True):
    """Count valid cases per key; each trigger emits the keys it updated (update mode).

    ``keys`` maps output names to Columns over standardised rows.
    """
    valid = valid_cases(raw_stream, run_ts)
    counts = valid.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(F.count(F.lit(1)).alias(count_name))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(sink_dir))

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    return _run(writer, available_now)


def read_running_counts(spark: SparkSession, sink_dir: str, keys: list[str], count_name: str = "cases",
                        schema: str | None = None) -> DataFrame:
    """Current counts: for each key the row of the latest micro-batch that updated it."""
    df = spark.read.schema(schema).parquet(sink_dir) if schema else spark.read.parquet(sink_dir)
    latest = F.max(F.struct(F.col("batch_id"), F.col(count_name))).getField(count_name)
    return df.groupBy(*keys).agg(latest.alias(count_name))


def daily_cases(raw_stream: DataFrame, sink_dir: str, checkpoint_dir: str, run_ts=None):
    """Running count of valid cases per UTC report day; no late row is dropped."""
    return running_valid_counts(raw_stream, {"report_date": F.to_date("fecha_reporte_web")},
                                sink_dir, checkpoint_dir, "cases", run_ts)


def status_counts(raw_stream: DataFrame, sink_dir: str, checkpoint_dir: str, run_ts=None):
    """Running count of valid cases per normalised status."""
    return running_valid_counts(raw_stream, {"estado": F.col("estado")},
                                sink_dir, checkpoint_dir, "total_cases", run_ts)


def latest_case_state(raw_stream: DataFrame, state_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Upsert each trigger's rows into the current-state table keyed by case id.

    A raw batch may arrive in several files over several triggers, and a replayed trigger
    changes nothing.
    """
    spark = raw_stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        jobs.upsert_case_state(spark, state_dir, batch)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _run(writer, available_now)


def weekly_cases_watermarked(raw_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                             lateness: str = "14 days", run_ts=None, available_now: bool = True):
    """Weekly valid cases per department (weeks start on Monday, UTC).

    A week is emitted once the watermark (latest report date seen minus ``lateness``) passes
    its end; rows for a week already closed are dropped. Append mode to the file sink.
    """
    valid = valid_cases(raw_stream, run_ts)
    weekly = (valid.withWatermark("fecha_reporte_web", lateness)
              .groupBy(F.window("fecha_reporte_web", "7 days", "7 days", "4 days").alias("week"),
                       F.col("departamento_nom"))
              .agg(F.count(F.lit(1)).alias("cases"))
              .select(F.to_date(F.col("week.start")).alias("week_start"),
                      F.to_date(F.col("week.end")).alias("week_end"),
                      "departamento_nom", "cases"))
    writer = (weekly.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _run(writer, available_now)


def ingest_manifest_stream(spark: SparkSession, raw_root: str, log_dir: str, checkpoint_dir: str,
                           source: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Append one control record per landed file to the control log, exactly once.

    Files stream in as whole texts. Zero-byte files, which Spark's file sources never read,
    are found in a listing of the zone: at each trigger, or once for a run that takes what has
    landed at its start and ends. Records whose file is already in the
    log are skipped, so replays and restarts never write a file twice.
    """
    from caselake.session import list_files, qualify
    from caselake.sources import raw_zone

    base = qualify(spark, raw_root).rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    stream = spark.readStream.format("text").option("wholetext", True) \
        .option("recursiveFileLookup", True)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    texts = stream.load(raw_root).select(
        F.when(uri.startswith(base), F.substring(uri, len(base) + 1, 1 << 30)).otherwise(uri).alias("path"),
        F.col("value").alias("body"),
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("modified_us"))

    def empty_files() -> list[tuple]:
        return [(u[len(base):] if u.startswith(base) else u, "", modified * 1000)
                for u, length, modified in list_files(spark, raw_root) if length == 0]

    at_start = empty_files() if available_now else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        empties = empty_files() if at_start is None else at_start
        bodies = batch
        if empties:
            bodies = bodies.unionByName(
                spark.createDataFrame(empties, "path string, body string, modified_us bigint"))
        records = raw_zone.ingest_manifest(bodies, source)
        if path_exists(spark, log_dir):
            logged = spark.read.schema("filename string").parquet(log_dir)
            records = records.join(logged, "filename", "left_anti")
        records.write.mode("append").parquet(log_dir)

    writer = texts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return _run(writer, available_now)


def read_manifest_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The control log, one record per file (the first written if a crash left a repeat)."""
    df = spark.read.parquet(log_dir)
    w = Window.partitionBy("filename").orderBy(F.col("timestamp"))
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")
