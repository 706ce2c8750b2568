"""Writes small landing folders of made-up records."""

from __future__ import annotations

import datetime as dt
import json

from ledgerloom.sources.landing import LANDING_SCHEMAS

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def day(n: float) -> dt.datetime:
    """The instant ``n`` days after the start of 2026 (UTC)."""
    return START + dt.timedelta(days=n)


def write(spark, folder, feeds: dict[str, list], pages: dict[str, list] | None = None) -> str:
    """``feeds``: per feed, rows ``(days, record)`` or, with several endpoints, ``(days, record, endpoint)``.  A
    record may be a dict or text; ``(days, record, endpoint, False)`` belongs to a run that never finished.
    ``pages``: per catalog endpoint, its records."""
    spark.createDataFrame([(1, "/x", "full", day(0), day(0), "ok", None), (2, "/x", "full", day(0), None, None, None)],
                          LANDING_SCHEMAS["sync_runs"]).write.parquet(f"{folder}/sync_runs.parquet")
    for feed, rows in feeds.items():
        out = []
        for n, (days, record, *more) in enumerate(rows):
            text = record if isinstance(record, str) else json.dumps(record)
            run = 1 if len(more) < 2 or more[1] else 2
            endpoint = [more[0]] if feed == "feed_documents" else []
            out.append((n, run, *endpoint, 1, 0, day(days), text))
        spark.createDataFrame(out, LANDING_SCHEMAS[feed]).write.parquet(f"{folder}/{feed}.parquet")
    if pages:
        out = [(n, 1, endpoint, 1, day(0), json.dumps(records)) for n, (endpoint, records) in enumerate(pages.items())]
        spark.createDataFrame(out, LANDING_SCHEMAS["catalog_pages"]).write.parquet(f"{folder}/catalog_pages.parquet")
    return str(folder)
