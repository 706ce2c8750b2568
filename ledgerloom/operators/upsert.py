"""Keyed upsert: insert new keys, replace existing rows wholesale, delete nothing.

Plain Parquet has no MERGE, so a merge is a pure function of the stored table
and the batch, and the result is published as a new snapshot folder; the
folder being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.landing import ARRIVAL_ORDER, latest_per_key


def upsert_by_key(stored: DataFrame, batch: DataFrame, keys: list[str],
                  origin: str | None = None) -> DataFrame:
    """Rows of ``stored`` whose key is not in ``batch``, plus every ``batch`` row.

    The batch must already hold one row per key.  With ``origin`` set, a
    column of that name tells ``'stored'`` from ``'batch'`` rows."""
    kept = stored.join(batch.select(*keys), keys, "left_anti")
    if origin:
        kept = kept.withColumn(origin, F.lit("stored"))
        batch = batch.withColumn(origin, F.lit("batch"))
    return kept.unionByName(batch)


def merge_latest(stored: DataFrame, batch: DataFrame, keys: list[str],
                 order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Last-writer-wins merge of rows carrying arrival-order columns: the
    newest row per key survives, whichever side it is on.  Replaying a batch
    that is already merged changes nothing."""
    return latest_per_key(stored.unionByName(batch), keys, order)
