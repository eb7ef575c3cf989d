"""The jobs end to end on the smallest tables: files written, layouts and logs."""

import glob
import os

from pyspark.sql import functions as F

from caselake.operators.clean import valid_cases
from caselake.plans import jobs
from caselake.sources import lake


def _raw(spark, small_dir):
    return lake.read_table(spark, small_dir, "case_reports")


def test_etl_to_lake_layout_and_counts(spark, small_dir, tmp_dir):
    raw = _raw(spark, small_dir)
    out = os.path.join(tmp_dir, "trusted")
    report = jobs.etl_to_lake(raw, out, "2022-07-01T00:00:00")
    trusted = spark.read.parquet(out)
    assert report["valid_rows"] == trusted.count() == valid_cases(raw).count()
    assert report["total_rows"] == raw.count()
    assert glob.glob(os.path.join(out, "año=*", "mes=*", "*.parquet"))
    assert trusted.select("proceso_etl_timestamp").distinct().count() == 1
    assert trusted.columns[-2:] == ["año", "mes"]


def test_combine_and_describe_and_encode(spark, small_dir, tmp_dir):
    raw = _raw(spark, small_dir)
    trusted = os.path.join(tmp_dir, "trusted")
    jobs.etl_to_lake(raw, trusted, "2022-07-01T00:00:00")
    sim = lake.read_table(spark, small_dir, "simulated_cases")
    combined = jobs.combine_sources(spark, trusted, sim, os.path.join(tmp_dir, "combined"))
    assert combined.count() == spark.read.parquet(trusted).count() + sim.count()
    outs = jobs.describe_and_encode(spark, os.path.join(tmp_dir, "combined"), os.path.join(tmp_dir, "refined"))
    by_state = spark.read.parquet(outs["cases_by_state"])
    assert by_state.agg(F.sum("total_cases")).first()[0] == combined.count()
    encoded = spark.read.parquet(outs["transformed_data"])
    assert encoded.count() == combined.count()
    k = encoded.select("estado").distinct().count()
    assert encoded.select(F.size("estado_encoded")).distinct().first()[0] == k - 1


def test_predict_outcome_writes_headed_parts(spark, small_dir, tmp_dir):
    trusted = os.path.join(tmp_dir, "trusted")
    jobs.etl_to_lake(_raw(spark, small_dir), trusted, "2022-07-01T00:00:00")
    out = os.path.join(tmp_dir, "predictions")
    result = jobs.predict_outcome(spark, trusted, out, verbose=False)
    assert 0.0 <= result["auc"] <= 1.0
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert parts
    for p in parts:
        with open(p) as fh:
            assert fh.readline().strip() == "features_json,recuperado_bin,prediction"
    back = jobs.read_predictions(spark, out)
    assert back.filter(~F.col("prediction").isin(0.0, 1.0)).count() == 0


def test_ingest_audit_logs(spark, small_dir, tmp_dir):
    attempts = lake.read_table(spark, small_dir, "ingest_attempts")
    files = lake.read_table(spark, small_dir, "raw_files")
    logs = os.path.join(tmp_dir, "logs")
    audit = jobs.ingest_audit(spark, attempts, files, logs, "2022-07-01T00:00:00")
    ok = audit.filter(F.col("status") == "success").count()
    err = audit.filter(F.col("status") == "error").count()
    assert ok + err == attempts.count()
    assert spark.read.parquet(os.path.join(logs, "control_log")).count() == ok
    assert spark.read.parquet(os.path.join(logs, "error_log")).count() == err


def test_register_table_recovers_partitions(spark, small_dir, tmp_dir):
    out = os.path.join(tmp_dir, "trusted")
    jobs.etl_to_lake(_raw(spark, small_dir), out, "2022-07-01T00:00:00")
    t = lake.register_table(spark, "trusted_cases_test", out, partitioned=True)
    assert t.count() == spark.read.parquet(out).count()
    csv_dir = os.path.join(tmp_dir, "csv")
    lake.write_csv(spark.range(5).withColumnRenamed("id", "n"), csv_dir)
    c = lake.register_table(spark, "csv_test", csv_dir, source="csv", schema="n long", header=True)
    assert sorted(r.n for r in c.collect()) == [0, 1, 2, 3, 4]


def test_command_line_etl_and_upsert(spark, small_dir, tmp_dir):
    from caselake.plans import cli

    raw = os.path.join(small_dir, "case_reports.parquet")
    out = cli.main(["etl", "--raw", raw, "--raw-format", "parquet", "--trusted", os.path.join(tmp_dir, "t"),
                    "--run-ts", "2022-07-01T00:00:00"])
    assert out["valid_rows"] > 0
    state = cli.main(["upsert", "--raw", raw, "--raw-format", "parquet", "--state", os.path.join(tmp_dir, "s")])
    assert state["cases"] == lake.read_table(spark, small_dir, "case_reports").select("id_de_caso").distinct().count()


def test_existing_output_is_kept_unless_overwrite_is_asked(spark, small_dir, tmp_dir):
    import pytest

    raw = _raw(spark, small_dir)
    out = os.path.join(tmp_dir, "trusted")
    jobs.etl_to_lake(raw, out, "2022-07-01T00:00:00")
    with pytest.raises(Exception):
        jobs.etl_to_lake(raw, out, "2022-07-02T00:00:00")
    assert spark.read.parquet(out).select("proceso_etl_timestamp").distinct().count() == 1
    jobs.etl_to_lake(raw, out, "2022-07-02T00:00:00", mode="overwrite")
    stamps = [r[0] for r in spark.read.parquet(out).select("proceso_etl_timestamp").distinct().collect()]
    assert [s.day for s in stamps] == [2]


def test_command_line_analysis_prediction_and_audit(spark, small_dir, tmp_dir):
    import uuid

    import pytest

    from caselake.plans import cli

    raw = os.path.join(small_dir, "case_reports.parquet")
    trusted = os.path.join(tmp_dir, "t")
    cli.main(["etl", "--raw", raw, "--raw-format", "parquet", "--trusted", trusted, "--run-ts", "2022-07-01T00:00:00"])
    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    lake.read_table(spark, small_dir, "simulated_cases").write.jdbc(
        url, "simulated", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    combined = os.path.join(tmp_dir, "c")
    cli.main(["combine", "--url", url, "--table", "simulated", "--driver", "org.apache.derby.jdbc.EmbeddedDriver",
              "--trusted", trusted, "--combined", combined])
    outs = cli.main(["analyze", "--combined", combined, "--output", os.path.join(tmp_dir, "refined")])
    assert spark.read.parquet(outs["cases_by_state"]).count() > 0
    preds = os.path.join(tmp_dir, "p")
    assert 0 <= cli.main(["predict", "--trusted", trusted, "--output", preds])["auc"] <= 1
    with pytest.raises(Exception):
        cli.main(["predict", "--trusted", trusted, "--output", preds])
    cli.main(["--overwrite", "predict", "--trusted", trusted, "--output", preds])
    zone = os.path.join(tmp_dir, "zone")
    os.makedirs(os.path.join(zone, "raw"))
    for r in lake.read_table(spark, small_dir, "raw_files").collect():
        with open(os.path.join(zone, r.path), "w") as fh:
            fh.write(r.body)
    attempts = os.path.join(small_dir, "ingest_attempts.parquet")
    cli.main(["audit", "--attempts", attempts, "--raw", zone, "--logs", os.path.join(tmp_dir, "logs")])
    n_ok = spark.read.parquet(os.path.join(tmp_dir, "logs", "control_log")).count()
    n_err = spark.read.parquet(os.path.join(tmp_dir, "logs", "error_log")).count()
    assert n_ok + n_err == spark.read.parquet(attempts).count()
