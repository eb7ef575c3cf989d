"""The lake's jobs: each takes input and output locations and a load time as arguments.

- ``etl_to_lake``: raw records -> standardised, validated trusted table (partitioned).
- ``etl_to_lake_and_db``: the same, plus an append of the same rows to the case database.
- ``combine_sources``: trusted cases + a second case table -> combined table.
- ``describe_and_encode``: combined table -> two status summaries and a one-hot encoding.
- ``predict_outcome``: trusted cases -> recovery model, test AUC, predictions CSV.
- ``predict_active_cases``: trusted cases -> saved model -> predictions for the cases still active.
- ``ingest_audit``: ingest calls + raw files -> control log and error log.
- ``upsert_case_state``, ``merge_landed_files``: raw batches or JSON files -> current-state table keyed by case id.
- ``run_case_workflow``: all of it in one run, from landed JSON files to predictions.
- ``etl_new_batches``: new raw batches only -> trusted table, rewriting only their months.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.functions import normalize_text
from caselake.operators import clean, combine, comparison, ml, summaries
from caselake.operators.history import BATCH, CASE, STATE_COLUMNS
from caselake.schemas import (
    ACTIVE_OUTCOME, DB_CASE_COLUMNS, FEED_FIELDS, MISSING_STATUS, PREDICTION_COLUMNS, RAW_CASE_COLUMNS)
from caselake.session import list_files, reliable_checkpoint, use_utc
from caselake.sources import jdbc, lake, raw_zone
from caselake.sources.commits import CommitLog
from caselake.sources.state_table import StateTable


def fixed_run_ts(run_ts=None) -> dt.datetime:
    """The run's load time, fixed once so every sink of the run carries the same stamp."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts


def etl_to_lake(raw: DataFrame, trusted_path: str, run_ts=None,
                partition_cols=("año", "mes"), mode: str = "errorifexists") -> dict:
    """Standardise and validate raw records and write the trusted table (``mode='overwrite'``
    replaces an existing one).

    Returns total, valid and rejected row counts. The valid count is read from the written
    table's footers; the total is a count of the raw input (a metadata read for Parquet).
    """
    spark = raw.sparkSession
    use_utc(spark)
    run_ts = fixed_run_ts(run_ts)
    clean.require_rows(raw, "raw zone")
    trusted = clean.valid_cases(raw, run_ts)
    lake.write_partitioned(trusted, trusted_path, partition_cols, mode)
    v = spark.read.parquet(trusted_path).count()
    t = raw.count()
    return {"total_rows": t, "valid_rows": v, "rejected_rows": t - v, "run_ts": run_ts}


def to_db_rows(trusted: DataFrame, year_col: str = "año") -> DataFrame:
    """Trusted rows restricted to the case database table's columns, the year as ``anio``."""
    return trusted.withColumnRenamed(year_col, "anio").select(*DB_CASE_COLUMNS)


def etl_to_lake_and_db(raw: DataFrame, trusted_path: str, url: str, table: str, properties: dict,
                       run_ts=None, connections: int = 8, idempotent: bool = False,
                       mode: str = "errorifexists") -> dict:
    """``etl_to_lake``, then append the same validated rows to the case database table.

    The rows are appended from the trusted table just written, so both sinks hold the same
    rows with the same load time and the raw zone is not read again. The database counts its
    rows before the append.
    """
    spark = raw.sparkSession
    report = etl_to_lake(raw, trusted_path, run_ts, mode=mode)
    before = jdbc.count_rows(spark, url, table, properties)
    rows = to_db_rows(spark.read.parquet(trusted_path))
    if idempotent:
        appended = jdbc.append_new_rows(spark, url, table, properties, rows, connections,
                                        narrow_by="fecha_reporte_web")
    else:
        jdbc.append_jdbc(rows, url, table, properties, connections)
        appended = report["valid_rows"]
    report.update({"db_rows_before": before, "db_rows_appended": appended})
    return report


def combine_sources(spark: SparkSession, trusted_path: str, other: DataFrame, combined_path: str,
                    mode: str = "errorifexists") -> DataFrame:
    """Union the trusted cases with another case table and write the combined table."""
    combined = combine.combine_sources(spark.read.parquet(trusted_path), other)
    lake.write_parquet(combined, combined_path, mode)
    return spark.read.parquet(combined_path)


def status_summaries(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cases per status and mean age per status, as the analysis writes them."""
    return (summaries.count_by(combined, "estado", "total_cases"),
            summaries.avg_by(combined, "estado", "edad", "avg_age"))


def describe_and_encode(spark: SparkSession, combined_path: str, output_path: str,
                        mode: str = "errorifexists", missing_status: str = MISSING_STATUS) -> dict:
    """Write ``cases_by_state``, ``avg_age_by_state`` and the one-hot ``transformed_data``.

    Every combined row is encoded: a NULL or empty status becomes ``missing_status`` there, the
    text that the trusted table uses too. Each pass reads only the columns that it needs.
    """
    combined = spark.read.parquet(combined_path)
    by_count, by_age = status_summaries(combined)
    out = output_path.rstrip("/")
    lake.write_parquet(by_count, f"{out}/cases_by_state", mode)
    lake.write_parquet(by_age, f"{out}/avg_age_by_state", mode)
    status = F.coalesce(F.nullif("estado", F.lit("")), F.lit(missing_status))
    lake.write_parquet(ml.one_hot(combined.withColumn("estado", status), "estado"), f"{out}/transformed_data", mode)
    return {name: f"{out}/{name}" for name in ("cases_by_state", "avg_age_by_state", "transformed_data")}


def model_rows(trusted: DataFrame, seed: int = 42) -> DataFrame:
    """Trusted rows usable by the outcome model, labelled and assigned a keyed split."""
    usable = trusted.filter(F.col("sexo").isNotNull() & F.col("fuente_tipo_contagio").isNotNull())
    return ml.keyed_split(ml.with_label(usable), seed=seed)


def predict_outcome(spark: SparkSession, trusted_path: str, output_path: str, run_ts=None,
                    seed: int = 42, max_iter: int = 10, verbose: bool = True,
                    mode: str = "errorifexists") -> dict:
    """Train the recovery model on the keyed 80/20 split, print the trained category
    mapping, score the test split, report AUC, and write the predictions CSV folder with a
    header in every part (``mode='overwrite'`` replaces the previous run's folder).
    """
    trusted = spark.read.parquet(trusted_path).select(
        "id_de_caso", "edad", "sexo", "fuente_tipo_contagio", "recuperado")
    rows = model_rows(trusted, seed)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model = ml.train_outcome_model(train, max_iter)
    mapping = ml.category_mapping(spark, model)
    scored = ml.score(model, test).withColumn("features_json", F.to_json(ml.feature_array())) \
        .select("features_json", ml.LABEL, "prediction", "probability") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        auc = ml.roc_auc(scored)
        if verbose:
            for r in mapping.orderBy("feature", "index").collect():
                print(f"{r['feature']}: {r['label']} -> {r['index']}")
            print(f"Test ROC AUC: {auc}")
        lake.write_csv(scored.select(*PREDICTION_COLUMNS), output_path, mode)
    finally:
        scored.unpersist()
    return {"auc": auc, "model": model, "predictions_path": output_path,
            "run_ts": fixed_run_ts(run_ts)}


def predict_active_cases(trusted: DataFrame, current: DataFrame, model_path: str) -> DataFrame:
    """Predict recovery for the valid cases of ``current`` that are still active.

    The model is fitted on the training split of ``trusted``, saved at ``model_path`` and used as
    loaded from there. Cases that it cannot judge have no prediction.
    """
    rows = model_rows(trusted)
    ml.train_outcome_model(rows.filter(F.col("split") == "train"), max_iter=100).save(model_path)
    active = clean.valid_cases(current).filter(normalize_text("recuperado") == ACTIVE_OUTCOME)
    return ml.score_all(PipelineModel.load(model_path), active.select(CASE, "edad", *ml.CATEGORY_INPUTS)) \
        .select(CASE, "edad", *ml.CATEGORY_INPUTS, "probability", "prediction")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions CSV folder back with its declared schema."""
    return spark.read.schema("features_json string, recuperado_bin int, prediction double") \
        .option("header", True).csv(path)


def audit_calls(attempts: DataFrame, raw_files: DataFrame) -> DataFrame:
    """One audit row per ingest call: a control record when the call landed a readable file,
    an error record otherwise ('file not found', 'unreadable file' or the call's error).
    """
    files = raw_zone.count_records(raw_files.select("path", "body")) \
        .select(F.col("path").alias("_path"), "layout", "n_records")
    a = attempts.join(files, attempts["landed_path"] == files["_path"], "left")
    found = F.col("_path").isNotNull()
    readable = F.col("layout").isNotNull()
    ok = F.col("error").isNull() & (F.col("http_status") == 200) & found & readable
    ok = F.coalesce(ok, F.lit(False))
    err = (F.when(ok, F.lit(None).cast("string"))
           .when(F.col("error").isNotNull(), F.col("error"))
           .when(~found, F.lit("file not found"))
           .otherwise(F.lit("unreadable file")))
    return a.select(
        "attempt_id",
        raw_zone.batch_timestamp(F.col("started_at")).alias("timestamp"),
        F.when(ok, F.col("n_records")).cast("bigint").alias("records_count"),
        "source",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.col("landed_path").alias("filename"),
        err.alias("error"),
    )


def ingest_audit(spark: SparkSession, attempts: DataFrame, raw_files: DataFrame, log_dir: str,
                 run_ts=None) -> DataFrame:
    """Audit ingest calls and append success rows to the control log and failures to the
    error log. Returns the audit rows."""
    use_utc(spark)
    audit = reliable_checkpoint(audit_calls(attempts, raw_files).withColumn(
        "audit_run_ts", F.lit(fixed_run_ts(run_ts)).cast("timestamp")))
    log = log_dir.rstrip("/")
    audit.filter(F.col("status") == "success").select(
        "timestamp", "records_count", "source", "status", "filename", "audit_run_ts"
    ).write.mode("append").parquet(f"{log}/control_log")
    audit.filter(F.col("status") == "error").select(
        "attempt_id", "timestamp", "error", "source", "audit_run_ts"
    ).write.mode("append").parquet(f"{log}/error_log")
    return audit.drop("audit_run_ts")


# ---------------------------------------------------------------- current-state tables

def case_state_table(spark: SparkSession, state_dir: str) -> StateTable:
    """The current-state table of raw case rows."""
    return StateTable(spark, state_dir, CASE, BATCH, [c for c in RAW_CASE_COLUMNS if c != BATCH])


def read_case_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-state table as of the latest merge."""
    return case_state_table(spark, state_dir).read(STATE_COLUMNS)


def upsert_case_state(spark: SparkSession, state_dir: str, batch_rows: DataFrame, batches=None) -> DataFrame:
    """Merge raw rows, whole batches or pieces of them, into the table at ``state_dir``.

    Repeating a run changes nothing, and a stopped run leaves the table as it was. A merge
    writes in proportion to its rows. Of two writers at once, the later one fails.
    """
    case_state_table(spark, state_dir).merge(batch_rows, batches)
    return read_case_state(spark, state_dir)


def merge_landed_files(spark: SparkSession, zone: str, state_dir: str, max_files: int | None = None,
                       landed: dict | None = None) -> dict:
    """Merge JSON files of the raw zone that no earlier run took into a current-state table.

    Files count in the order of their names, in whatever order they arrive. Those that are empty
    or unreadable hold no cases and are reported by name in ``{state_dir}/unreadable`` and in the
    result, beside the names of all files taken. Records without a case id are left out. Runs that
    work off a backlog can share one listing of the zone, ``landed``, as it takes longer with every file.
    """
    landed = raw_zone.landed_files(spark, zone) if landed is None else landed
    table = json_state_table(spark, state_dir)
    done = set(table.batches())
    files = sorted(name for name in landed if name not in done)[:max_files]
    if not files:
        return {"files": [], "unreadable": []}
    records, unreadable = raw_zone.read_raw_zone(spark, zone, only={name: landed[name] for name in files})
    unreadable.write.mode("append").parquet(f"{state_dir.rstrip('/')}/unreadable")
    table.merge(records.filter(F.col(CASE).isNotNull()), files)
    return {"files": files, "unreadable": sorted(r["path"] for r in unreadable.collect())}


def json_state_table(spark: SparkSession, state_dir: str) -> StateTable:
    """The current-state table of records read from JSON files, by file name."""
    return StateTable(spark, state_dir, CASE, "path", FEED_FIELDS)


# ---------------------------------------------------------------- the scheduled run

def run_case_workflow(spark: SparkSession, zone: str, url: str, properties: dict, cases_table: str, other_table: str,
                      out_dir: str, other_key: str, run_ts=None, connections: int = 8) -> DataFrame:
    """The whole run, from landed JSON files to summaries, encoded cases and predictions.

    Below the new folder ``out_dir`` it writes ``trusted`` (by report year and month), ``combined``
    (with the database's ``other_table``, read in slices of ``other_key``), ``refined`` (both status
    summaries and the encoded cases), ``predictions`` (CSV), ``unreadable`` (files that gave no
    records) and ``run_log`` (rows per stage), and appends the trusted rows to ``cases_table``. Without any record it
    fails before it writes. Returns one row per status: estado, total_cases, avg_age.
    """
    out, run_ts = out_dir.rstrip("/"), fixed_run_ts(run_ts)
    records, unreadable = raw_zone.read_raw_zone(spark, zone, RAW_CASE_COLUMNS)
    report = etl_to_lake_and_db(raw_zone.as_raw_cases(records), f"{out}/trusted", url, cases_table, properties, run_ts, connections)
    lake.write_parquet(unreadable, f"{out}/unreadable")
    other = jdbc.read_evenly(spark, url, other_table, properties, other_key, connections)
    combined = combine_sources(spark, f"{out}/trusted", other, f"{out}/combined")
    tables = describe_and_encode(spark, f"{out}/combined", f"{out}/refined")
    predict_outcome(spark, f"{out}/trusted", f"{out}/predictions", run_ts, verbose=False)
    stages = [("raw", report["total_rows"]), ("trusted", report["valid_rows"]), ("appended", report["db_rows_appended"]),
              ("combined", combined.count()), ("encoded", spark.read.parquet(tables["transformed_data"]).count()),
              ("predicted", read_predictions(spark, f"{out}/predictions").count())]
    log = spark.createDataFrame([(n, stage, int(rows), run_ts) for n, (stage, rows) in enumerate(stages, 1)],
                                "step int, stage string, rows bigint, run_ts timestamp")
    lake.write_parquet(log.coalesce(1), f"{out}/run_log")
    ages = spark.read.parquet(tables["avg_age_by_state"]).withColumnRenamed("estado", "status")
    counts = spark.read.parquet(tables["cases_by_state"])
    return counts.join(ages, F.col("estado").eqNullSafe(F.col("status")), "left").select("estado", "total_cases", "avg_age")


# ---------------------------------------------------------------- incremental trusted table

def read_trusted(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """The trusted table kept by ``etl_new_batches``."""
    months = CommitLog(spark, trusted_dir).latest()[1]["months"]
    root = trusted_dir.rstrip("/")
    folders = [f"{root}/run={run}/{month}" for month, run in months.items()]
    return spark.read.option("basePath", root).parquet(*folders).drop("run")


def etl_new_batches(raw: DataFrame, trusted_dir: str, run_ts=None, max_batches: int | None = None) -> dict:
    """Bring the trusted table up to date with the raw batches that no earlier run took.

    Only the new batches' rows are read, apart from their names, and only the months that they
    report on are written again. The table's log names the batches taken and the live folder of
    each month, so a stopped or repeated run neither doubles nor loses a row. Returns the names
    of the batches taken and the months written.
    """
    spark = raw.sparkSession
    use_utc(spark)
    log = CommitLog(spark, trusted_dir)
    number, content = log.latest()
    done, months = content.get("batches", []), content.get("months", {})
    names = {r[0] for r in raw.select(BATCH).distinct().collect()} - set(done)
    new = sorted(names)[:max_batches]
    if not new:
        return {"batches": [], "months": []}
    rows = clean.valid_cases(raw.filter(F.col(BATCH).isin(new)), fixed_run_ts(run_ts))
    root, run, parts = trusted_dir.rstrip("/"), uuid.uuid4().hex[:12], ["año", "mes"]
    lake.write_partitioned(rows, f"{root}/run={run}", parts)
    touched = {"/".join(uri.split("/")[-3:-1]) for uri, _, _ in list_files(spark, f"{root}/run={run}")}
    if earlier := [f"{root}/run={months[month]}/{month}" for month in touched if month in months]:
        kept = spark.read.option("basePath", root).parquet(*earlier).drop("run")
        lake.write_partitioned(kept, f"{root}/run={run}", parts, "append")
    log.add(number, {"batches": [*done, *new], "months": months | dict.fromkeys(touched, run)})
    return {"batches": new, "months": sorted(touched)}


# ---------------------------------------------------------------- model choice, comparison of stores

def choose_outcome_model(rows: DataFrame, model_path: str) -> DataFrame:
    """Cross-validate the encodings of the outcome model and save the better one, fitted on all rows.

    ``rows`` has the case id, the model's inputs and the label. Returns one row per encoding and
    fold: encoding, fold, test_rows, auc. Without any ROC area the first encoding is kept.
    """
    results = ml.cross_validate(rows.withColumn("fold", ml.keyed_fold()))
    areas = {e: [r[3] for r in results if r[0] == e and r[3] is not None] for e in ml.ENCODINGS}
    best = max(ml.ENCODINGS, key=lambda e: sum(areas[e]) / len(areas[e]) if areas[e] else 0.0)
    if results:
        ml.fit_encoded(ml.weighted_combinations(rows), best).save(model_path)
    return rows.sparkSession.createDataFrame(results, "encoding string, fold int, test_rows bigint, auc double")


def reconcile_lake_and_db(lake_rows: DataFrame, db_rows: DataFrame, missing_path: str) -> DataFrame:
    """Cases on which the trusted table and the case database disagree; see ``disagreements``.

    Writes the distinct lake rows that the database lacks to ``missing_path``, ready to append.
    """
    rows = reliable_checkpoint(comparison.compare_stores(lake_rows, db_rows))
    lake.write_parquet(rows.filter("in_lake = 1 AND in_db = 0").select(lake_rows.columns), missing_path)
    return comparison.disagreements(rows)
