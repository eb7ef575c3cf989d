"""Named queries over a folder of case tables (``{folder}/{table}.parquet``).

Each function takes ``(spark, folder)``, reads the tables it needs, runs the operators and
returns a DataFrame. Queries that write a table (summaries, quarantine, logs, lake
tables) write it to a fresh folder under the session's checkpoint folder and return what
was written. Queries stamp a fixed load time, ``QUERY_RUN_TS``, so results are repeatable.
The session time zone is set to UTC: case dates and landing names are UTC instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.functions import normalize_text, parse_age, parse_timestamp
from caselake.operators import approx, clean, comparison, epidemic, history, layout, profiling, spelling
from caselake.plans import batch_totals, jobs
from caselake.schemas import ETL_FIELDS, RAW_CASE_COLUMNS, RAW_CASE_SCHEMA
from caselake.session import use_utc, work_dir
from caselake.sources import lake
from caselake.streaming import cases as streaming
from caselake.streaming import ingests

# Load time stamped by these queries.
QUERY_RUN_TS = dt.datetime(2022, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Source named in control records written by these queries.
FEED_SOURCE = "case-feed"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return lake.read_table(spark, folder, name)


def _raw(spark, folder):
    return _read(spark, folder, "case_reports")


def _valid(spark, folder):
    return clean.valid_cases(_raw(spark, folder), QUERY_RUN_TS)


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    out = work_dir(spark, name)
    lake.write_parquet(df, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- ETL and analysis

def etl_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The trusted table the ETL writes from the raw case records, read back."""
    out = work_dir(spark, "trusted")
    jobs.etl_to_lake(_raw(spark, folder), out, QUERY_RUN_TS)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- validation and profiles

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total, valid and rejected rows of one ETL run, and the failure counts."""
    return clean.quality_report(_raw(spark, folder))


def quarantine_rejected_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected raw row with its first failure reason; the quarantine table is written."""
    return _write_and_read(clean.quarantine_rejected(_raw(spark, folder)), "quarantine")


def parse_age_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw age text and the age the ETL takes from it."""
    return profiling.parse_age_text(_raw(spark, folder))


def parse_case_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw report-date text and the timestamp the ETL takes from it."""
    return profiling.parse_case_dates(_raw(spark, folder))


def department_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw department spellings per normalised name."""
    return profiling.name_variants(_raw(spark, folder), "departamento_nom")


def city_code_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality codes seen with more than one normalised name."""
    return profiling.code_name_conflicts(_raw(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value of every raw column."""
    return profiling.column_profile(_raw(spark, folder))


def duplicate_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows inside each raw file."""
    return profiling.duplicate_rows_by_file(_raw(spark, folder))


# ---------------------------------------------------------------- case history

def case_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often and in how many batches each case was delivered."""
    return history.case_recurrence(_raw(spark, folder))


def latest_case_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of each case, from the latest batch that delivered it."""
    return history.latest_case_state(_raw(spark, folder))


def upsert_case_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw batches into a keyed current-state table, one after another in landing
    order, and return the final table."""
    raw, landed = _raw(spark, folder), work_dir(spark, "landed_batches")
    # One folder per batch, as they land, so that a merge reads its own batches only.
    lake.write_partitioned(raw, landed, ["source_file"])
    batches = lake.read_parquet(spark, landed, RAW_CASE_SCHEMA)
    table = jobs.case_state_table(spark, work_dir(spark, "case_state"))
    table.merge_each(batches, sorted(r[0] for r in raw.select("source_file").distinct().collect()))
    return jobs.read_case_state(spark, table.path)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive batches delivering the same case."""
    return history.status_transitions(_raw(spark, folder))


def batch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and unchanged cases per raw batch."""
    return history.batch_changes(_raw(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per batch that landed more than thirty days after their report date."""
    return history.late_arrivals(_raw(spark, folder))


def stale_cases(spark: SparkSession, folder: str, min_missed: int = 1) -> DataFrame:
    """Cases that the feed stopped sending, with the number of batches that left them out."""
    raw = _raw(spark, folder)
    return history.stale_cases(history.latest_case_state(raw), raw, min_missed)


def case_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every case's periods of unchanged status and outcome."""
    return history.case_history(_raw(spark, folder))


# ---------------------------------------------------------------- comparing sources

def compare_simulated_cases(spark: SparkSession, folder: str, query: str = comparison.MAKE_UP_SQL) -> DataFrame:
    """The make-up of valid and simulated cases side by side, before they are combined."""
    raw = _raw(spark, folder)
    valid = raw.filter(parse_timestamp("fecha_reporte_web").isNotNull() & parse_age("edad").between(0, 120))
    return comparison.compare_cases(valid, _read(spark, folder, "simulated_cases"), query)


def locate_simulated_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The municipality code of each simulated case, taken from the reported cases' places."""
    return comparison.locate_cases(_read(spark, folder, "simulated_cases"), _raw(spark, folder))


# ---------------------------------------------------------------- raw zone and files


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every ingest call and append to the control and error logs."""
    return jobs.ingest_audit(spark, _read(spark, folder, "ingest_attempts"),
                             _read(spark, folder, "raw_files"), work_dir(spark, "ingest_logs"),
                             QUERY_RUN_TS)


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The error records of the ingest audit, appended to the error log."""
    audit = ingest_audit(spark, folder)
    return audit.filter(F.col("status") == "error").select("attempt_id", "timestamp", "error", "source")


# ---------------------------------------------------------------- outcome model

def _model_rows(spark, folder):
    valid = _valid(spark, folder).select("id_de_caso", "edad", "sexo", "fuente_tipo_contagio", "recuperado")
    return jobs.model_rows(valid)


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded-hash 80/20 split of the model's rows."""
    return _model_rows(spark, folder).select("id_de_caso", "split")


def predict_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """ETL to the trusted table, then the prediction job; returns the exported predictions."""
    trusted_path = work_dir(spark, "trusted")
    jobs.etl_to_lake(_raw(spark, folder), trusted_path, QUERY_RUN_TS)
    out = work_dir(spark, "ml_predictions")
    jobs.predict_outcome(spark, trusted_path, out, QUERY_RUN_TS)
    return jobs.read_predictions(spark, out)


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_cases_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct case ids per normalised department over all raw rows."""
    return approx.approx_distinct_by(_raw(spark, folder), "departamento_nom")


def approx_age_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of valid ages per department."""
    return approx.approx_quantiles_by(_valid(spark, folder), "departamento_nom")


def approx_top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality codes holding at least one percent of raw rows."""
    return approx.frequent_values(_raw(spark, folder), "ciudad_municipio", 0.01)


# ---------------------------------------------------------------- streaming

def _stream_source(spark, folder):
    use_utc(spark)
    return streaming.read_raw_stream(spark, f"{folder.rstrip('/')}/case_reports[.]parquet")


def stream_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cases per report day, counted by a checkpointed stream over the raw records."""
    base = work_dir(spark, "stream_daily")
    streaming.daily_cases(_stream_source(spark, folder), f"{base}/sink", f"{base}/checkpoint", QUERY_RUN_TS)
    return streaming.read_running_counts(spark, f"{base}/sink", ["report_date"], "cases")


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cases per normalised status, counted by a checkpointed stream."""
    base = work_dir(spark, "stream_status")
    streaming.status_counts(_stream_source(spark, folder), f"{base}/sink", f"{base}/checkpoint", QUERY_RUN_TS)
    return streaming.read_running_counts(spark, f"{base}/sink", ["estado"], "total_cases")


def stream_latest_case_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current record of every case, upserted by a checkpointed stream."""
    base = work_dir(spark, "stream_state")
    streaming.latest_case_state(_stream_source(spark, folder), f"{base}/state", f"{base}/checkpoint")
    return jobs.read_case_state(spark, f"{base}/state")


def stream_weekly_cases_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly valid cases per department, weeks closed after a 14-day lateness allowance."""
    base = work_dir(spark, "stream_weekly")
    streaming.weekly_cases_watermarked(_stream_source(spark, folder), f"{base}/sink", f"{base}/checkpoint",
                                       "14 days", QUERY_RUN_TS)
    return spark.read.schema("week_start date, week_end date, departamento_nom string, cases bigint") \
        .parquet(f"{base}/sink")


# ---------------------------------------------------------------- publishing, reconciling, choosing a model

def publish_sql_table(spark: SparkSession, folder: str) -> DataFrame:
    """The case database table as CSV files of the refined zone, published and read by name."""
    cases, files = _read(spark, folder, "loaded_cases"), work_dir(spark, "published_cases")
    lake.write_publishable_csv(cases, files, ["anio", "mes"])
    lake.publish_table(spark, "published_cases", files, cases.schema, ["anio", "mes"])
    return spark.sql(f"SELECT {', '.join(cases.columns)} FROM published_cases")


def reconcile_lake_and_db(spark: SparkSession, folder: str) -> DataFrame:
    """Cases on which the trusted table and the case database table disagree."""
    return jobs.reconcile_lake_and_db(jobs.to_db_rows(_valid(spark, folder)), _read(spark, folder, "loaded_cases"),
                                      work_dir(spark, "missing_in_db"))


def cross_validate_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the outcome model per encoding of its categories and fold; saves the better model."""
    return jobs.choose_outcome_model(_model_rows(spark, folder).drop("split"), work_dir(spark, "outcome_model"))


def incremental_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The trusted table after runs that each took the raw batches landed since the last one."""
    raw, trusted = _raw(spark, folder), work_dir(spark, "trusted_incremental")
    per_run = -(-raw.select("source_file").distinct().count() // 4) or 1
    while jobs.etl_new_batches(raw, trusted, QUERY_RUN_TS, per_run)["batches"]:
        pass
    return jobs.read_trusted(spark, trusted).select(
        "id_de_caso", "fecha_reporte_web", "edad", "departamento_nom", "ciudad_municipio_nom", "estado",
        "recuperado", "source_file", F.col("año").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes"))


# ---------------------------------------------------------------- upkeep of the lake

def lay_out_cases_by_dates(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """The date ranges of the trusted table's files, laid out for filters on either date."""
    dates = ["fecha_reporte_web", "fecha_de_notificaci_n"]
    table = layout.write_by_two_dates(_valid(spark, folder), work_dir(spark, "trusted_by_dates"), *dates, files)
    return layout.file_date_ranges(table, *dates)


def totals_from_batch_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and different cases of the batches landed per month, from saved summaries."""
    summaries_dir = work_dir(spark, "batch_summaries")
    batch_totals.summarise_new_batches(_raw(spark, folder), summaries_dir)
    return batch_totals.monthly_totals(batch_totals.read_summaries(spark, summaries_dir))


def misspelt_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality names one character away from a more frequent name in their department."""
    places = _raw(spark, folder).select("departamento", normalize_text("ciudad_municipio_nom").alias("name"))
    names = clean.not_null_filter(places, "departamento", "name").groupBy("departamento", "name") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return spelling.misspelt_names(names, "departamento")


def stream_failed_ingests(spark: SparkSession, folder: str, allowance: str = "1 hour") -> DataFrame:
    """Ingest calls that failed or whose file didn't land in time, from streams of both."""
    use_utc(spark)

    def stream(name: str, schema: str) -> DataFrame:
        return streaming.read_raw_stream(spark, f"{folder.rstrip('/')}/{name}[.]parquet", schema=schema)

    job = work_dir(spark, "failed_ingests")
    calls = stream("ingest_attempts", "attempt_id bigint, started_at timestamp, source string, error string, landed_path string")
    ingests.watch_ingests(calls, stream("raw_files", "path string, landed_at timestamp"), job, allowance, ended=True)
    return ingests.read_ingest_errors(spark, job)


def monthly_cases_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cases per department and report month, the month taken from the trusted table's folders."""
    trusted = etl_to_lake(spark, folder)
    return trusted.groupBy("departamento_nom", F.col("año").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes")) \
        .agg(F.count(F.lit(1)).alias("cases"))


# ---------------------------------------------------------------- the epidemic and its open cases

def nowcast_cases_by_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Cases by day of first symptoms, recent days corrected for cases not reported yet."""
    return epidemic.nowcast_by_onset(history.current_rows(_raw(spark, folder), ["fecha_inicio_sintomas", "fecha_reporte_web"]))


def outcome_curve_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cases still ill, recovered and dead by days since diagnosis and age band."""
    return epidemic.outcome_curve(clean.valid_cases(history.current_rows(_raw(spark, folder), ETL_FIELDS), QUERY_RUN_TS))
