"""Session helpers and catalog tables."""

import os

from pyspark.sql import functions as F

from caselake.session import checkpoint_root, list_files, path_exists, work_dir
from caselake.sources import lake


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and not path_exists(spark, a)


def test_listing_keeps_zero_byte_files_and_skips_markers(spark, tmp_dir):
    for name, body in [("a.json", "[]"), ("empty.json", ""), ("_SUCCESS", ""), (".hidden", "x")]:
        with open(os.path.join(tmp_dir, name), "w") as fh:
            fh.write(body)
    names = sorted((os.path.basename(u), n) for u, n, _ in list_files(spark, tmp_dir))
    assert names == [("a.json", 2), ("empty.json", 0)]


def test_bucketed_copy_joins_without_exchange(spark, tmp_dir):
    df = spark.range(1000).select(F.col("id").cast("string").alias("id_de_caso"), (F.col("id") % 7).alias("v"))
    lake.save_clustered(df, "cases_bucketed_a", 4, ["id_de_caso"], path=os.path.join(tmp_dir, "a"))
    lake.save_clustered(df, "cases_bucketed_b", 4, ["id_de_caso"], path=os.path.join(tmp_dir, "b"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("cases_bucketed_a").join(spark.table("cases_bucketed_b"), "id_de_caso")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 1000
        assert "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
