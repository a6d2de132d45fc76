"""Incrementally load the feed by fetch day, using a load log to resume interrupted runs.

Downloads can arrive days late, so the log stores a fingerprint of each day's rows and a run resumes from the first
day whose fingerprint changed. All later days are reloaded too, so an older download never overrides a newer one.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from quotemill.functions.dates import utc_day
from quotemill.operators.keys import has_key
from quotemill.operators.quotes import find_quotes_missing_keys, latest_quotes
from quotemill.schemas import BAR_KEY
from quotemill.session import run_concurrently, stage
from quotemill.sources.files import HadoopFiles
from quotemill.sources.inputs import Folders, open_inputs_and_workspace
from quotemill.sources.table import Table
from quotemill.sources.versions import VersionStore
from quotemill.sources.workspace import Workspace

log = logging.getLogger(__name__)

LOG_SCHEMA = (
    "load_day DATE, batch_rows BIGINT, rejected_rows BIGINT, inserted_rows BIGINT, replaced_rows BIGINT, "
    "total_rows BIGINT"
)


@dataclass(frozen=True)
class LoadLog:
    """JSON log of completed loads. Each load rewrites the whole log, which stays small at one entry per day."""

    spark: SparkSession
    path: str

    @property
    def inserted(self) -> Table:
        """The keys and load days of inserted bars, tracked so that reloading a day gives the same counts."""
        return Table(
            self.spark,
            f"{self.path}/inserted",
            "ticker STRING, date DATE, load_day DATE",
            BAR_KEY,
        )

    def entries(self) -> dict[dt.date, dict]:
        lines = [
            line
            for file in self._current()
            for line in HadoopFiles(self.spark).read(file).splitlines()
        ]
        return {
            dt.date.fromisoformat(entry["load_day"]): entry
            for entry in map(json.loads, lines)
        }

    def finish(self, day: dt.date, **metrics: int | str) -> None:
        """Record a completed load and invalidate the entries for all later days."""
        earlier_entries = [
            entry for logged_day, entry in self.entries().items() if logged_day < day
        ]
        lines = map(
            json.dumps, [*earlier_entries, {"load_day": day.isoformat(), **metrics}]
        )
        with VersionStore(self.spark, self.path).new() as version_dir:
            HadoopFiles(self.spark).write(
                f"{version_dir}/log.json", "\n".join(lines).encode()
            )

    def read(self) -> DataFrame:
        """Return one row per completed load."""
        return self.spark.read.json(self._current(), schema=LOG_SCHEMA)

    def _current(self) -> list[str]:
        latest_version = next(VersionStore(self.spark, self.path).published(), None)
        return [f"{latest_version}/log.json"] if latest_version else []


def _count_rows_per_day(df: DataFrame) -> dict[dt.date, int]:
    return dict(df.groupBy("load_day").count().collect())


def _get_pending_days(
    fingerprints: dict[dt.date, str], entries: dict[dt.date, dict]
) -> list[dt.date]:
    """Return the feed's days in order, starting at the first one that is new or has changed since it was loaded."""
    stale_days = [
        day
        for day, fingerprint in fingerprints.items()
        if entries.get(day, {}).get("content") != fingerprint
    ]
    start_day = min(stale_days, default=dt.date.max)
    if missing := [
        str(day) for day in entries if day > start_day and day not in fingerprints
    ]:
        raise ValueError(
            f"The rows of {start_day} have changed, but the feed no longer holds the later days {missing}"
        )
    return sorted(day for day in fingerprints if day >= start_day)


def load_by_day(
    workspace: Workspace, quotes: DataFrame, max_loads: int | None = None
) -> LoadLog:
    """Upsert up to ``max_loads`` pending fetch days into the price table.

    Batches and metrics for all of these days are prepared in one pass, so each load only processes its own batch.
    """
    table = workspace.prices
    load_log = LoadLog(workspace.spark, workspace.path("load_log"))
    quotes = quotes.withColumn("load_day", utc_day("fetched_at"))
    summary = quotes.groupBy("load_day").agg(
        expr(
            "count(*) || ' rows, ' || sum(cast(xxhash64(quote_id) AS decimal(28))) AS content"
        ),
        count_distinct(when(~has_key(BAR_KEY), col("quote_id"))).alias("rejected"),
    )
    daily_stats = {row.load_day: row for row in summary.collect()}
    days = _get_pending_days(
        {day: row.content for day, row in daily_stats.items()}, load_log.entries()
    )[:max_loads]
    if not days:
        return load_log

    start_ts = dt.datetime.combine(days[0], dt.time(), dt.UTC)
    pending_quotes = quotes.filter(
        (col("fetched_at") >= start_ts) & (col("load_day") <= days[-1])
    )
    batches = stage(
        latest_quotes(pending_quotes, within=["load_day"]), partition_by=["load_day"]
    )
    inserted_since_start = load_log.inserted.read().filter(col("load_day") >= days[0])
    existing_bars = table.read().join(inserted_since_start, list(BAR_KEY), "left_anti")
    first_seen = batches.groupBy(*BAR_KEY).agg(F.min("load_day").alias("load_day"))
    batch_counts, new_bars, total_rows, _ = run_concurrently(
        workspace.spark,
        lambda: _count_rows_per_day(batches),
        lambda: stage(first_seen.join(existing_bars, list(BAR_KEY), "left_anti")),
        existing_bars.count,
        lambda: workspace.quarantine(
            f"quotes/from={days[0]}", find_quotes_missing_keys(pending_quotes)
        ),
    )
    load_log.inserted.upsert(new_bars, check_key=False)
    load_log.inserted.compact_if_due()
    insert_counts = _count_rows_per_day(new_bars)
    for day in days:
        n_batch = batch_counts.get(day, 0)
        n_new = insert_counts.get(day, 0)
        total_rows += n_new
        table.upsert(batches.filter(col("load_day") == day), check_key=False)
        load_log.finish(
            day,
            content=daily_stats[day].content,
            batch_rows=n_batch,
            rejected_rows=daily_stats[day].rejected,
            inserted_rows=n_new,
            replaced_rows=n_batch - n_new,
            total_rows=total_rows,
        )
        log.info(
            "Loaded %d bars fetched on %s; the table has %d", n_batch, day, total_rows
        )
    return load_log


def resume_daily_loads(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    pause_after: int = 1,
) -> DataFrame:
    """Load the feed into the price table day by day and return the load log.

    The job stops after ``pause_after`` loads, then resumes using only the persisted log and table.
    """
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    workspace.prices.create_if_missing(inputs.prices)
    load_by_day(workspace, inputs.quotes, max_loads=pause_after)
    load_log = load_by_day(workspace, inputs.quotes)
    workspace.prices.compact_if_due()
    return load_log.read()
