"""Case history across raw batches.

Each ingest re-fetches the feed, so a case recurs in many batches (``source_file``; names
sort in landing order). All operators first combine rows with a map-side partial aggregate,
per case or per (case, batch), so a case delivered very often stays cheap; windows then run
over at most one row per batch of a case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions import fill_category, parse_timestamp
from caselake.operators.ties import with_tie_breaker
from caselake.session import reliable_checkpoint

CASE = "id_de_caso"
BATCH = "source_file"

# Columns of the current-state table of a case.
STATE_COLUMNS = ["fecha_reporte_web", "estado", "recuperado", "fecha_recuperado", "fecha_muerte"]


def case_recurrence(raw: DataFrame) -> DataFrame:
    """Per case: rows, distinct batches, first and last batch.

    Batches are told apart and compared by number: numbers need no sorting of all rows, and far
    less memory than names. Numbering them runs in one task, over one row per landing.
    """
    numbered = raw.select(BATCH).filter(F.col(BATCH).isNotNull()).distinct() \
        .withColumn("number", F.row_number().over(Window.orderBy(BATCH)))
    names = F.broadcast(reliable_checkpoint(numbered))
    per_batch = raw.select(CASE, BATCH).join(names, BATCH, "left").groupBy(CASE, "number").agg(F.count(F.lit(1)).alias("n"))
    cases = per_batch.groupBy(CASE).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.min("number").alias("first"),
        F.max("number").alias("last"),
    )
    for end in ("first", "last"):
        cases = cases.join(names.select(F.col("number").alias(end), F.col(BATCH).alias(f"{end}_file")), end, "left")
    return cases.select(CASE, "rows", "files", "first_file", "last_file")


def latest_rows(raw: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Per case, the row from its latest batch and the number of batches holding it.

    Rows of one batch that differ are ranked by comparing the columns in table order as
    text, NULL lowest, and the greatest is taken. Columns: the case id, ``versions`` and
    ``row`` (a struct of the batch and at least the ``needed`` columns, by default all).

    Rows are combined where they are read and sent once, by case. Columns that are not ``needed``
    only decide between differing rows of a batch, so they are sent for such rows alone.
    """
    others = [c for c in raw.columns if c not in (CASE, BATCH)]
    values = others
    if needed is not None:
        deciding = others[: 1 + max(map(others.index, needed))]
        raw = with_tie_breaker(raw, [F.col(CASE), F.col(BATCH)], [F.col(c) for c in deciding], at_once=True)
        values = ["tie_breaker", *dict.fromkeys(needed)]
    # A struct, as a set leaves out NULL.
    batches = F.collect_set(F.struct(BATCH))
    return raw.groupBy(CASE).agg(F.max(F.struct(BATCH, *values)).alias("row"), F.size(batches).cast("bigint").alias("versions"))


def current_rows(raw: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Each case once, as its row from the latest batch that delivered it: the whole row, or at
    least its case id, batch and ``needed`` columns."""
    latest = latest_rows(raw, needed).select(CASE, "row.*")
    return latest.select(*[c for c in raw.columns if c in latest.columns])


def latest_case_state(raw: DataFrame) -> DataFrame:
    """The current record of each case: its row from the latest batch that delivered it."""
    latest = latest_rows(raw, STATE_COLUMNS)
    return latest.select(
        CASE, F.col("row").getField(BATCH).alias(BATCH),
        *[F.col("row").getField(c).alias(c) for c in STATE_COLUMNS], "versions")


def stale_cases(state: DataFrame, batches: DataFrame, min_missed: int = 1) -> DataFrame:
    """Cases of the current-state table that the newest ``min_missed`` batches or more left out.

    ``batches`` has the name of every batch. Their ranking runs in one task: it has one row per
    landing, not per case.
    """
    newest_first = Window.orderBy(F.col(BATCH).desc())
    missed = (F.row_number().over(newest_first) - 1).cast("bigint")
    ranked = batches.select(BATCH).distinct().withColumn("missed_batches", missed)
    return (state.join(ranked.filter(F.col("missed_batches") >= min_missed), BATCH)
            .select(CASE, BATCH, "estado", "recuperado", "missed_batches"))


def case_history(raw: DataFrame) -> DataFrame:
    """Per case, its periods of unchanged status and outcome over the batches that hold it.

    The state in a batch is the one ``batch_changes`` compares. A period lasts from the landing
    of its first batch to that of the next period's; the current one has no end. Counting the
    changes so far numbers the periods, so all steps after the first share one shuffle by case.
    """
    state = F.struct(fill_category("estado").alias("s"), F.col("recuperado").alias("r"))
    per_batch = raw.groupBy(CASE, BATCH).agg(F.max(state).alias("state"))
    in_order = Window.partitionBy(CASE).orderBy(BATCH)
    prev = F.lag("state").over(in_order)
    marked = per_batch.withColumn("prev", prev)
    same = (F.col("prev").isNotNull() & F.col("state.s").eqNullSafe(F.col("prev.s"))
            & F.col("state.r").eqNullSafe(F.col("prev.r")))
    numbered = marked.withColumn("period", F.sum((~same).cast("int")).over(in_order))
    periods = numbered.groupBy(CASE, "period").agg(
        F.min(BATCH).alias("first_batch"), F.first("state").alias("state"), F.count(F.lit(1)).alias("files"))
    periods = periods.withColumn("valid_from", landing_instant("first_batch"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(CASE).orderBy("period"))
    return periods.select(CASE, "valid_from", valid_to.alias("valid_to"), F.col("state.s").alias("estado"),
                          F.col("state.r").alias("recuperado"), "files")


def _status(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_status", fill_category("estado"))


def status_transitions(raw: DataFrame) -> DataFrame:
    """How often a case's status changes between consecutive batches delivering it."""
    per_batch = _status(raw).groupBy(CASE, BATCH).agg(F.max("_status").alias("from_status"))
    w = Window.partitionBy(CASE).orderBy(BATCH)
    pairs = per_batch.withColumn("to_status", F.lead("from_status").over(w))
    return (pairs.filter(F.col("to_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def batch_changes(raw: DataFrame) -> DataFrame:
    """Per batch: rows, cases, and how many cases are new, changed or repeated unchanged.

    The state of a case in a batch is (normalised status, raw outcome), the greatest pair
    among its rows there; it is compared with the case's state in its previous batch.
    """
    state = F.struct(fill_category("estado").alias("s"), F.col("recuperado").alias("r"))
    per_batch = raw.groupBy(BATCH, CASE).agg(F.max(state).alias("state"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(CASE).orderBy(BATCH)
    prev = F.lag("state").over(w)
    marked = per_batch.withColumn("prev", prev).withColumn("seen", F.lag(BATCH).over(w).isNotNull())
    same = (F.col("state.s").eqNullSafe(F.col("prev.s")) & F.col("state.r").eqNullSafe(F.col("prev.r")))
    return marked.groupBy(BATCH).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("cases"),
        F.count_if(~F.col("seen")).alias("new_cases"),
        F.count_if(F.col("seen") & ~same).alias("changed_cases"),
        F.count_if(F.col("seen") & same).alias("unchanged_cases"),
    )


def landing_instant(batch_name) -> F.Column:
    """The UTC instant encoded in a batch name such as raw/covid_data_20200501_111102.json."""
    c = F.col(batch_name) if isinstance(batch_name, str) else batch_name
    stamp = F.regexp_extract(c, r"([0-9]{8}_[0-9]{6})", 1)
    return F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMdd_HHmmss"))


def late_arrivals(raw: DataFrame, late_days: float = 30.0) -> DataFrame:
    """Per batch: rows, rows landed more than ``late_days`` after their report date, and the
    largest lag in days."""
    landed = landing_instant(BATCH)
    report = parse_timestamp("fecha_reporte_web")
    lag = (F.unix_micros(landed) - F.unix_micros(report)) / 86_400_000_000
    return (raw.select(BATCH, landed.alias("landed_at"), lag.alias("lag"))
            .groupBy(BATCH, "landed_at")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > late_days).alias("late_rows"),
                 F.max("lag").alias("max_lag")))
