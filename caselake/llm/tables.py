"""Saving intermediate tables where every executor can read them again."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caselake.session import work_dir

#: A table is broadcast only when it has at most this many (narrow) rows.
BROADCAST_ROWS = 100_000
#: Rows whose results a Python worker holds and sends at a time.
BLOCK_ROWS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet below the checkpoint folder and read back.

    Later steps, and tasks retried after a lost executor, read the file instead of computing
    the rows again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_small(df: DataFrame, name: str, rows: int) -> DataFrame:
    """As ``saved``, for narrow tables of about ``rows`` rows: one file for each million."""
    return saved(df.coalesce(rows // 1_000_000 + 1), name)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count proves it small, else unchanged.

    Meant for saved tables, whose row count comes from the file footers.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def release_memory() -> None:
    """Give memory that this Python worker has freed back to the system.

    Arrow and the C library keep it otherwise, and workers stay beside the executor's own process.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def in_blocks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The rows of ``batches`` in order, at most ``BLOCK_ROWS`` at a time, to keep results small."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.iloc[start : start + BLOCK_ROWS]
        del batch
        release_memory()


_remembered: list[tuple[Any, Any]] = []


def remember_only(make: Callable | None, *arguments: Any) -> Any:
    """``make(*arguments)``, kept for later tasks of this Python worker until another one is asked for.

    Workers outlive their jobs, so what one operator remembers would stay while others run.
    Without ``make``, only forgets.
    """
    if not _remembered or _remembered[0][0] != (make, arguments):
        _remembered.clear()
        release_memory()
        _remembered.append(((make, arguments), make(*arguments) if make else None))
    return _remembered[0][1]
