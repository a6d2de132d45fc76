"""Rolling sums, minima, maxima and squared deviations per ticker.

Spark recomputes a ``ROWS n PRECEDING`` frame for every row, so a 100-bar mean costs 100 operations per bar.
This module builds long windows from shorter segments with ``lag``: five bars form a 5-bar segment, five of
those a 25-bar segment, and four of those a 100-bar window. All steps share one shuffle and one sort. Unlike
a difference of cumulative sums, a result never depends on a value outside its window.

Windows are partitioned by ticker. With one bar per ticker and date, partition size is bounded by the number
of dates, regardless of the number of tickers or downloads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.columns import quoted

TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"
RUNS_PER_STEP = 5


class WindowSegment(NamedTuple):
    """A segment of ``size`` consecutive bars ending ``offset`` bars before the current row."""

    size: int
    offset: int

    def of(self, stat_name: str, default: str = "NULL") -> str:
        """Return the SQL expression for the statistic ``stat_name`` over this segment."""
        column = f"{stat_name}_{self.size}"
        if not self.offset:
            return column
        return f"lag({column}, {self.offset}, {default}) OVER ({TICKER_WINDOW_SPEC})"


class RollingStatistic(NamedTuple):
    """A rolling statistic, defined by its per-bar SQL, window sizes, and a function to combine adjacent segments.

    ``aggregate`` names the equivalent SQL aggregate function for a single window, if there is one.
    """

    name: str
    value: str
    spans: Sequence[int]
    combine: Callable[[list[WindowSegment]], str]
    aggregate: str | None = None


def partial_sum(name: str, value: str, spans: Sequence[int]) -> RollingStatistic:
    """Define a rolling sum that treats nulls and bars before the start of the history as 0."""
    return RollingStatistic(
        name,
        f"coalesce({value}, 0)",
        spans,
        lambda segments: " + ".join(s.of(name, "0") for s in segments),
        "sum",
    )


def full_sum(name: str, value: str, spans: Sequence[int]) -> RollingStatistic:
    """Define a rolling sum that is null unless the window is full and contains no nulls."""
    return RollingStatistic(
        name, value, spans, lambda segments: " + ".join(s.of(name) for s in segments)
    )


def highest(name: str, value: str, spans: Sequence[int]) -> RollingStatistic:
    """Define a rolling maximum that ignores nulls."""
    return RollingStatistic(
        name,
        value,
        spans,
        lambda segments: f"greatest({', '.join(s.of(name) for s in segments)})",
        "max",
    )


def lowest(name: str, value: str, spans: Sequence[int]) -> RollingStatistic:
    """Define a rolling minimum that ignores nulls."""
    return RollingStatistic(
        name,
        value,
        spans,
        lambda segments: f"least({', '.join(s.of(name) for s in segments)})",
        "min",
    )


def squared_deviations(
    name: str, sums: RollingStatistic, span: int
) -> RollingStatistic:
    """Define a rolling sum of squared deviations from the mean, for one of the window sizes of a `full_sum`.

    Segments are combined using the differences between their means, which is numerically stable for large,
    nearly constant prices.
    """

    def combine(segments: list[WindowSegment]) -> str:
        latest, *preceding = segments
        deltas = {
            s: f"({s.of(sums.name)} / {s.size} - {latest.of(sums.name)} / {latest.size})"
            for s in preceding
        }
        within_ss = " + ".join(s.of(name) for s in segments if s.size > 1) or "0"
        between_ss = " + ".join(
            f"{s.size} * pow({delta}, 2)" for s, delta in deltas.items()
        )
        delta_sum = " + ".join(f"{s.size} * {delta}" for s, delta in deltas.items())
        return f"{within_ss} + {between_ss} - pow({delta_sum}, 2) / {sum(s.size for s in segments)}"

    return RollingStatistic(name, f"0D * ({sums.value})", (span,), combine)


def _runs(span: int, segment_size: int) -> list[WindowSegment]:
    return [
        WindowSegment(min(segment_size, span - offset), offset)
        for offset in range(0, span, segment_size)
    ]


def with_rolling(
    bars: DataFrame, stats: Sequence[RollingStatistic], output_exprs: dict[str, str]
) -> DataFrame:
    """Add the columns in ``output_exprs``, whose SQL can reference each rolling statistic as ``<name>_<span>``."""
    if any(span < 1 for stat in stats for span in stat.spans):
        raise ValueError("A span must hold at least one bar")
    rolling_df = bars.selectExpr(
        "*", *(f"{stat.value} AS {stat.name}_1" for stat in stats)
    )
    size = 1
    while any(span > size for stat in stats for span in stat.spans):
        next_size = size * RUNS_PER_STEP
        step_exprs = []
        for stat in stats:
            lengths = {
                length
                for span in stat.spans
                for length in (span % next_size, min(span, next_size))
            }
            step_exprs += [
                f"{stat.combine(_runs(n, size))} AS {stat.name}_{n}"
                for n in sorted(lengths)
                if n > size
            ]
        rolling_df, size = rolling_df.selectExpr("*", *step_exprs), next_size
    passthrough_columns = [
        quoted(name) for name in bars.columns if name not in output_exprs
    ]
    return rolling_df.selectExpr(
        *passthrough_columns,
        *(f"{sql} AS {name}" for name, sql in output_exprs.items()),
    )
