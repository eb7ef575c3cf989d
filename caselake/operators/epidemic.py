"""Curves over an epidemic: cases by onset, corrected for late reports, and outcomes by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions import parse_timestamp
from caselake.operators.history import BATCH, landing_instant
from caselake.session import reliable_checkpoint


def nowcast_by_onset(current: DataFrame, max_delay: int = 28) -> DataFrame:
    """Cases per day of first symptoms, as reported and with those still to be reported estimated.

    ``current`` has each case once. How many cases a day will gain is taken from earlier days: for
    each delay ``k``, how the cases reported within ``k`` days outgrew those within ``k - 1`` on all
    days that are at least ``k`` days old. Cases without both dates, or with a delay outside 0 to
    ``max_delay`` days, are left out. All steps after the first read one row per day and delay.
    """
    onset, report = F.to_date(parse_timestamp("fecha_inicio_sintomas")), F.to_date(parse_timestamp("fecha_reporte_web"))
    counts = reliable_checkpoint(
        current.select(onset.alias("onset_date"), F.datediff(report, onset).alias("delay"))
        .filter(F.col("delay").between(0, max_delay)).groupBy("onset_date", "delay").agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg(F.max(F.date_add("onset_date", F.col("delay")))).first()[0]
    age = F.datediff(F.lit(latest).cast("date"), "onset_date")

    within = lambda days: F.sum(F.when(F.col("delay") <= days, F.col("n")).otherwise(0))
    k = F.col("k")
    growth = (counts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_delay)))).filter(age >= k)
              .groupBy("k").agg(within(k).alias("now"), within(k - 1).alias("before"))
              .select("k", F.when(F.col("before") == 0, 1.0).otherwise(F.col("now") / F.col("before")).alias("factor")))
    factors = {r.k: r.factor for r in growth.collect()}
    # By age in days, what the cases of a day are still to be multiplied with.
    to_come = [1.0]
    for days in range(max_delay, 0, -1):
        to_come.insert(0, to_come[0] * factors.get(days, 1.0))
    still = F.element_at(F.array(*map(F.lit, to_come)), F.least(age, F.lit(max_delay)) + 1)
    return (counts.groupBy("onset_date").agg(F.sum("n").alias("reported"))
            .withColumn("estimated", F.col("reported") * still))


def outcome_curve(cases: DataFrame, band: int = 10) -> DataFrame:
    """Share of cases still ill, recovered and dead by days since diagnosis, per age band.

    ``cases`` has each valid case once. A case without an end counts as at risk until its batch
    landed (the Aalen-Johansen estimate with two outcomes). Cases without a diagnosis or with an
    end before it are left out. The windows read one row per age band and day.
    """
    recovered, died = F.col("fecha_recuperado").isNotNull(), F.col("fecha_muerte").isNotNull()
    end = F.coalesce("fecha_recuperado", "fecha_muerte", landing_instant(BATCH))
    per_day = (cases.select((F.floor(F.col("edad") / band) * band).cast("int").alias("age_band"),
                            F.datediff(F.to_date(end), F.to_date("fecha_diagnostico")).alias("day"),
                            recovered.alias("recovered"), (~recovered & died).alias("died"))
               .filter(F.col("day") >= 0).groupBy("age_band", "day")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("recovered").alias("recovered"), F.count_if("died").alias("died")))
    days = Window.partitionBy("age_band").orderBy("day")
    so_far, from_now = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(0, Window.unboundedFollowing)
    share = lambda c: F.sum(F.col(c) / F.col("at_risk") * F.col("ill_before")).over(so_far)
    return (per_day.withColumn("at_risk", F.sum("n").over(from_now))
            .withColumn("share_ill", F.product(1 - (F.col("recovered") + F.col("died")) / F.col("at_risk")).over(so_far))
            .withColumn("ill_before", F.lag("share_ill", 1, 1.0).over(days))
            .withColumns({"share_recovered": share("recovered"), "share_died": share("died")})
            .filter(F.col("recovered") + F.col("died") > 0)
            .select("age_band", "day", "at_risk", "recovered", "died", "share_ill", "share_recovered", "share_died"))
