"""The stored bronze and silver tables: Spark tables of one database.

A table is read through a view of its name.  A rebuild writes a new table beside the old one
(``<name>__<version>``) and then points the view at it, so readers see the old rows or the new
ones, also when a build or a check fails.  Versions out of use stay until they are dropped
(``DROP TABLE``): going back is pointing the view at one.

A change to some keys overwrites the partitions that hold them, in place.  Tables are partitioned by
``slice``: blocks of ``slice_keys`` consecutive key numbers.  The source numbers its records in
the order of their creation, so a day's new and recently edited records share few slices, and a
table has as many slices as its size asks for.

Values that belong to a table, such as its sync cursor, are kept as properties of its view.
One job writes to a table at a time; any number read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import workspace as W
from ledgerloom.functions import json_values as J

SLICE = "slice"
SLICE_KEYS = 1_000_000
#: Slices for keys that are not numbers.
TEXT_SLICES = 16


class Warehouse:
    """``database`` is created when missing; without one, a run gets a database of its own
    under the shared checkpoint folder.  In a session with a metastore, tables outlive it."""

    def __init__(self, spark: SparkSession, database: str | None = None, slice_keys: int = SLICE_KEYS):
        self.spark, self.slice_keys = spark, slice_keys
        self.database = database or f"run_{uuid.uuid4().hex[:12]}"
        if not spark.catalog.databaseExists(self.database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {J.ident(self.database)}"
                      + ("" if database else f" LOCATION {J.lit(W.new_run_folder(spark, self.database))}"))
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def _name(self, table: str) -> str:
        return f"{J.ident(self.database)}.{J.ident(table)}"

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table)).drop(SLICE)

    # ------------------------------------------------------------ properties

    def properties(self, table: str) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").collect()} if table in self else {}

    def set_properties(self, table: str, **values: str) -> None:
        self._set(table, "VIEW", values)

    def _set(self, name: str, kind: str, values: dict[str, str]) -> None:
        listed = ", ".join(f"{J.lit(k)} = {J.lit(v)}" for k, v in values.items())
        self.spark.sql(f"ALTER {kind} {self._name(name)} SET TBLPROPERTIES ({listed})")

    # ------------------------------------------------------------ whole tables

    def _sliced(self, df: DataFrame, key: str, slice_keys: int) -> DataFrame:
        number = f"try_cast({J.ident(key)} AS bigint)"
        return df.withColumn(SLICE, F.expr(f"coalesce({number} DIV {slice_keys}, -1 - pmod(hash({J.ident(key)}), {TEXT_SLICES}))"))

    def write(self, table: str, df: DataFrame, key: str) -> str:
        """Writes all rows of a table as a new version, which shows once published.

        ``key`` is the column that changes name later; the rows of a slice are written together."""
        version = f"{table}__{uuid.uuid4().hex[:12]}"
        (self._sliced(df, key, self.slice_keys).hint("rebalance", SLICE).write.partitionBy(SLICE)
         .saveAsTable(self._name(version)))
        self._set(version, "TABLE", {"key": key, "slice_keys": str(self.slice_keys)})
        return version

    def publish(self, versions: dict[str, str], **values: str) -> None:
        """Shows these versions as the tables; each table changes at once and keeps its properties."""
        for table, version in versions.items():
            kept = {k: v for k, v in self.properties(table).items() } | values | {"version": version}
            listed = ", ".join(f"{J.lit(k)} = {J.lit(v)}" for k, v in kept.items())
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(table)} TBLPROPERTIES ({listed}) AS SELECT * FROM {self._name(version)}")

    def replace_all(self, frames: dict[str, DataFrame], keys: dict[str, str], check=None) -> dict[str, DataFrame]:
        """Writes whole tables concurrently and publishes them after ``check`` has seen them as written."""
        versions = W.run_concurrently((t, lambda t=t, df=df: self.write(t, df, keys[t])) for t, df in frames.items())
        written = {t: self.read(v) for t, v in versions.items()}
        if check:
            check(written)
        self.publish(versions)
        return written

    # ------------------------------------------------------------ changes

    def change(self, table: str, changed: DataFrame, rows: DataFrame) -> None:
        """Replaces all rows whose key is in ``changed`` (one column, named like the table's key) by ``rows``.

        Only slices of changed keys are read and overwritten; readers see each slice before or after."""
        version = self.properties(table)["version"]
        stored = self.properties(version)
        key, slice_keys = stored["key"], int(stored["slice_keys"])
        changed = changed.select(key)
        touched = {r[0]: r[1] for r in self._sliced(changed, key, slice_keys).groupBy(SLICE).count().collect()}
        if not touched:
            return
        old = self.spark.table(self._name(version)).where(F.col(SLICE).isin(list(touched))).join(
            W.sent_if_few(changed, sum(touched.values())), key, "left_anti")
        new = self._sliced(rows, key, slice_keys)
        emptied = set(touched) - {r[0] for r in new.select(SLICE).distinct().collect()}
        if emptied:  # of slices without new rows, those that keep no old ones
            emptied -= {r[0] for r in old.where(F.col(SLICE).isin(list(emptied))).select(SLICE).distinct().collect()}
        columns = self.spark.table(self._name(version)).columns
        old.select(columns).unionByName(new.select(columns)).hint("rebalance", SLICE).write.insertInto(self._name(version), overwrite=True)
        for number in emptied:
            nothing = ", ".join(["NULL"] * (len(columns) - 1))
            self.spark.sql(f"INSERT OVERWRITE TABLE {self._name(version)} PARTITION ({SLICE} = {number}) SELECT {nothing} WHERE false")

    def upsert(self, table: str, rows: DataFrame, key: str) -> None:
        """Inserts new keys and replaces the rows of stored ones; creates a missing table.  ``rows`` has one row per key."""
        if table in self:
            rows = W.cut_lineage(rows)
            self.change(table, rows.select(key), rows)
        else:
            self.publish({table: self.write(table, rows, key)})
