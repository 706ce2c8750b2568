"""Lazy bronze and silver DataFrames over one landing folder.

``Lake`` memoises the DataFrame *plans* so that a job touching several tables
refers to one plan per table; Spark then reuses identical exchanges inside a
single query.  Nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import bronze as B
from ledgerloom.plans import silver_children as SC
from ledgerloom.plans import silver_headers as SH
from ledgerloom.plans.specs import BY_TABLE
from ledgerloom.sources import landing as L

HEADER_TABLES = tuple(SH.HEADERS)
CHILD_TABLES = tuple(c.table for c in SC.CHILDREN)
TAX_TABLES = tuple(t.table for t in SC.TAXES)
SILVER_TABLES = HEADER_TABLES + CHILD_TABLES + TAX_TABLES


class Lake:
    def __init__(self, spark: SparkSession, folder: str, scope: L.RowScope | None = None,
                 overrides: dict[str, DataFrame] | None = None, bronze: dict[str, DataFrame] | None = None):
        L.configure(spark)
        self.spark = spark
        self.folder = folder
        self.scope = scope
        self._bronze: dict[str, DataFrame] = dict(bronze or {})
        self._silver: dict[str, DataFrame] = dict(overrides or {})
        self._lines: dict[str, DataFrame] = {}
        self._runs: DataFrame | None = None

    @property
    def runs(self) -> DataFrame:
        if self._runs is None:
            self._runs = L.sync_runs(self.spark, self.folder)
        return self._runs

    def bronze(self, table: str) -> DataFrame:
        if table not in self._bronze:
            self._bronze[table] = B.bronze_table(self.spark, self.folder, BY_TABLE[table], self.scope,
                                                 runs=self.runs)
        return self._bronze[table]

    def lines(self, child: str) -> DataFrame:
        """Child rows with the internal tax text column (input of tax tables)."""
        if child not in self._lines:
            spec = SC.CHILD_BY_TABLE[child]
            self._lines[child] = SC.child_lines(self.bronze(spec.header), spec)
        return self._lines[child]

    def silver(self, table: str) -> DataFrame:
        if table not in self._silver:
            if table in SH.HEADERS:
                df = SH.HEADERS[table](self.bronze(table))
            elif table in SC.CHILD_BY_TABLE:
                df = self.lines(table)
                if SC.TAX_TEXT in df.columns:
                    df = df.drop(SC.TAX_TEXT)
            elif table in SC.TAX_BY_TABLE:
                spec = SC.TAX_BY_TABLE[table]
                df = SC.tax_table(self.lines(spec.lines), spec)
            else:
                raise KeyError(table)
            self._silver[table] = df
        return self._silver[table]

    def silver_tables(self, names=SILVER_TABLES) -> dict[str, DataFrame]:
        return {n: self.silver(n) for n in names}

    def narrow(self, columns: dict[str, list[str]]) -> dict[str, DataFrame]:
        """Only the named columns of several silver tables, each computed once
        and checkpointed to the shared checkpoint folder (concurrently).

        Checks that touch many tables but few columns (keys and references)
        then plan and run over small, lineage-free inputs instead of re-deriving
        every table from the landed JSON inside one very large plan."""
        from ledgerloom import workspace as W

        return W.run_concurrently(
            (t, lambda t=t, cols=tuple(dict.fromkeys(cols)): W.cut_lineage(self.silver(t).select(*cols)))
            for t, cols in columns.items())
