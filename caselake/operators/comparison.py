"""Comparing case sources before they are combined, and predictions with what happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and shares of each attribute value among trusted and simulated cases.
MAKE_UP_SQL = """
WITH cases AS (
    SELECT true AS trusted, estado, sexo, fuente_tipo_contagio, recuperado FROM trusted_cases
    UNION ALL
    SELECT false, estado, sexo, fuente_tipo_contagio, recuperado FROM simulated_cases
), attributes AS (
    SELECT trusted, stack(4, 'estado', estado, 'sexo', sexo, 'fuente_tipo_contagio', fuente_tipo_contagio,
                          'recuperado', recuperado) AS (attribute, text)
    FROM cases
), counted AS (
    SELECT attribute, upper(trim(BOTH ' ' FROM text)) AS value,
           count_if(trusted) AS trusted_rows, count_if(NOT trusted) AS simulated_rows
    FROM attributes
    GROUP BY ALL
)
SELECT *, trusted_rows / nullif(sum(trusted_rows) OVER (PARTITION BY attribute), 0) AS trusted_share,
       simulated_rows / nullif(sum(simulated_rows) OVER (PARTITION BY attribute), 0) AS simulated_share
FROM counted
"""


def compare_cases(trusted: DataFrame, simulated: DataFrame, query: str = MAKE_UP_SQL) -> DataFrame:
    """Run SQL over both sources, named as the views ``trusted_cases`` and ``simulated_cases``."""
    trusted.createOrReplaceTempView("trusted_cases")
    simulated.createOrReplaceTempView("simulated_cases")
    return trusted.sparkSession.sql(query)


def place_name(name: str) -> Column:
    """A place name without regard to case, accents and spacing."""
    plain = F.translate(F.upper(F.col(name)), "ÁÉÍÓÚÜÑ", "AEIOUUN")
    return F.trim(F.regexp_replace(plain, r"[\x09-\x0D\x20\xA0]+", " "))


def locate_cases(cases: DataFrame, located: DataFrame, case_id: str = "sim_id") -> DataFrame:
    """The municipality code of each case, looked up by its department and municipality names.

    ``located`` has names and codes. Where one place has several codes, the most frequent wins
    (ties: the smallest); ``candidates`` tells how many there were. Unknown places and missing
    names have none. The lookup table has one row per place, however many cases there are.
    """
    names = [place_name("departamento_nom").alias("department"), place_name("ciudad_municipio_nom").alias("municipality")]
    codes = (located.select(*names, "ciudad_municipio").dropna()
             .groupBy("department", "municipality", "ciudad_municipio").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct(-F.col("n"), F.col("ciudad_municipio"))).getField("ciudad_municipio")
    places = codes.groupBy("department", "municipality").agg(
        best.alias("ciudad_municipio"), F.count(F.lit(1)).alias("candidates"))
    return (cases.select(case_id, *names).join(places, ["department", "municipality"], "left")
            .select(case_id, "ciudad_municipio", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates")))


def prediction_quality_by_run(parts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per prediction run (the folder of its parts), how often the predicted recovery was right.

    ``parts`` has the ``path`` of every exported part and ``predictions`` their typed rows with
    the ``file`` each came from. Runs without rows are listed too; ratios over nothing are NULL.
    """
    run = lambda path: F.regexp_extract(path, r"(?s)^(.*)/", 1).alias("run")
    files = parts.select(run("path"), F.lit(None).cast("int").alias("label"), F.lit(None).cast("double").alias("predicted"))
    rows = predictions.select(run("file"), F.col("recuperado_bin").alias("label"), F.col("prediction").alias("predicted"))
    cell = lambda label, predicted: F.count_if((F.col("label") == label) & (F.col("predicted") == predicted))
    counted = files.unionByName(rows).groupBy("run").agg(
        F.count_if(F.col("label").isNull()).alias("parts"),
        F.count("label").alias("rows"),
        cell(1, 1.0).alias("true_positives"),
        cell(0, 1.0).alias("false_positives"),
        cell(0, 0.0).alias("true_negatives"),
        cell(1, 0.0).alias("false_negatives"),
    )
    right = F.col("true_positives")
    return (counted.withColumn("accuracy", F.try_divide(right + F.col("true_negatives"), F.col("rows")))
            .withColumn("precision", F.try_divide(right, right + F.col("false_positives")))
            .withColumn("recall", F.try_divide(right, right + F.col("false_negatives"))))


def compare_stores(lake: DataFrame, db: DataFrame, key: str = "id_de_caso",
                   ignored: str = "proceso_etl_timestamp") -> DataFrame:
    """The distinct rows of two copies of a table: its columns, ``in_lake`` and ``in_db``.

    Rows are equal when all columns but ``ignored`` are, NULL equal to NULL. ``ignored`` keeps the
    greatest value that the lake has for the row, else that of the database.
    """
    columns = [c for c in lake.columns if c != ignored]
    sides = lake.withColumn("in_lake", F.lit(1)).unionByName(db.select(lake.columns).withColumn("in_lake", F.lit(0)))
    newest = F.max(F.struct("in_lake", ignored)).getField(ignored)
    return sides.groupBy(*columns).agg(
        newest.alias(ignored), F.max("in_lake").alias("in_lake"), F.max(1 - F.col("in_lake")).alias("in_db"))


def disagreements(rows: DataFrame, key: str = "id_de_caso", ignored: str = "proceso_etl_timestamp") -> DataFrame:
    """Cases whose rows differ between the stores, from ``compare_stores``.

    Columns: ``key``, issue ('lake_only', 'db_only' or 'differs'), lake_rows, db_rows,
    shared_rows, and conflicts: for 'differs', the columns in which the stores have no value in
    common. Values are compared column by column, so a case with very many rows needs no room.
    """
    count = lambda condition: F.count_if(condition).alias
    lake, db = F.col("in_lake") == 1, F.col("in_db") == 1
    cases = rows.groupBy(key).agg(count(lake)("lake_rows"), count(db)("db_rows"), count(lake & db)("shared_rows"))
    cases = cases.filter("shared_rows < lake_rows OR shared_rows < db_rows")
    issue = F.when(F.col("db_rows") == 0, "lake_only").when(F.col("lake_rows") == 0, "db_only").otherwise("differs")
    cases = cases.withColumn("issue", issue)

    compared = [c for c in rows.columns if c not in (key, ignored, "in_lake", "in_db")]
    value = lambda c: F.col(c).cast("string")
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), value(c).alias("value"))
                                 for i, c in enumerate(compared)]))
    differing = rows.join(cases.filter("issue = 'differs'").select(key), key, "left_semi")
    held = differing.select(key, "in_lake", "in_db", values.alias("v")).groupBy(key, "v").agg(
        (F.max("in_lake") + F.max("in_db") == 2).alias("common"))
    apart = held.groupBy(key, "v.place", "v.column").agg(F.max("common").alias("common")).filter("NOT common")
    conflicts = F.transform(F.array_sort(F.collect_list(F.struct("place", "column"))), lambda c: c["column"])
    found = cases.join(apart.groupBy(key).agg(conflicts.alias("conflicts")), key, "left")
    return found.select(key, "issue", "lake_rows", "db_rows", "shared_rows",
                        F.coalesce("conflicts", F.array().cast("array<string>")).alias("conflicts"))
