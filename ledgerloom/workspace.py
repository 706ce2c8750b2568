"""Where jobs write the tables they publish.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, and each
run takes a fresh sub-folder so a table being read is never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many keys (some 20 MB) are sent to every task of a join at most.
FEW_KEYS = 200_000


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/ledgerloom/{job}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Writes a table to a new folder and returns it read back from there.

    The folder is new, so a failed write leaves no half-published table that a
    reader could pick up (Spark's commit writes ``_SUCCESS`` last)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives lost executors)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_few(keys: DataFrame, n: int) -> DataFrame:
    """``keys`` (``n`` rows) for a join with a large table.  Few keys go to the tasks that read the table,
    which then is not shuffled; Spark cannot tell by itself, as it takes a checkpoint for as large as its source."""
    return F.broadcast(keys) if n <= FEW_KEYS else keys


def run_concurrently(tasks: Iterable[tuple[str, Callable[[], object]]], workers: int = 8) -> dict[str, object]:
    """Runs independent Spark actions from a small pool of driver threads.

    Each action is its own Spark job; submitting them together lets the
    scheduler fill the cluster with tasks of several small tables at once
    instead of running their stages one after another."""
    tasks = list(tasks)
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks}
        return {name: f.result() for name, f in futures.items()}


def publish_all(frames: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Publishes several tables, each to ``out/<name>``, concurrently."""
    return run_concurrently((name, lambda df=df, name=name: publish(df, f"{out}/{name}"))
                            for name, df in frames.items())


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    return run_concurrently((name, df.count) for name, df in frames.items())
