"""Date filters and time-based train/validation/test splits."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from quotemill.operators.joins import join_lookup
from quotemill.session import stage

# About 18 months.
TRAILING_DAYS = 549

SPLITS = ("train", "validation", "test")
# Maps each subset name to the splits it includes.
SUBSETS = {
    "train": ("train",),
    "validation": ("validation",),
    "test": ("test",),
    "train_valid": ("train", "validation"),
    "all": SPLITS,
}


def filter_date_range(
    df: DataFrame, start: dt.date, end: dt.date | None = None
) -> DataFrame:
    """Filter to dates from ``start`` through the optional ``end``. Both bounds are inclusive."""
    date = col("date")
    return df.filter(date >= start if end is None else date.between(start, end))


def filter_trailing_period(
    df: DataFrame, days: int = TRAILING_DAYS, per: Sequence[str] = ()
) -> DataFrame:
    """Filter to rows within ``days`` days of the latest date, either overall or within each ``per`` group."""
    start = date_sub(F.max("date"), days).alias("_start")
    if not per:
        return df.filter(col("date") >= df.agg(start).scalar())
    start_dates = stage(df.groupBy(*per).agg(start))
    return (
        join_lookup(df, start_dates, per, "date")
        .filter("date >= _start")
        .select(*df.columns)
    )


def date_bounds(df: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Return the minimum and maximum date, or ``(None, None)`` for an empty DataFrame."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    return min_date, max_date


@dataclass(frozen=True)
class SplitFractions:
    """Fractions of the date range used for training and validation. The remainder is the test period."""

    train_share: float = 0.7
    validation_share: float = 0.15

    def __post_init__(self) -> None:
        if not 0 < self.train_share <= self.train_share + self.validation_share <= 1:
            raise ValueError(
                "The train share must be positive, and both shares together at most 1"
            )


DEFAULT_SPLIT_FRACTIONS = SplitFractions()


@dataclass(frozen=True)
class TimeSplit:
    """Inclusive end dates of the train and validation periods. Both are None if the input was empty."""

    train_end: dt.date | None
    validation_end: dt.date | None

    @classmethod
    def of(
        cls, df: DataFrame, fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS
    ) -> TimeSplit:
        """Split ``df`` by date range rather than row count, so all tickers have the same cutoff dates."""
        min_date, max_date = date_bounds(df)
        if min_date is None:
            return cls(None, None)
        # Use exact fractions to avoid an off-by-one cutoff date: in floating point, 0.7 * 90 is less than 63.
        train_cutoff = Fraction(str(fractions.train_share))
        cutoffs = (
            train_cutoff,
            train_cutoff + Fraction(str(fractions.validation_share)),
        )
        return cls(
            *(
                min_date + dt.timedelta(math.floor(cutoff * (max_date - min_date).days))
                for cutoff in cutoffs
            )
        )

    @property
    def is_empty(self) -> bool:
        return self.train_end is None

    def column(self) -> Column:
        """Return an expression that maps each row's ``date`` to its split name."""
        date = col("date")
        return (
            when(date <= self.train_end, "train")
            .when(date <= self.validation_end, "validation")
            .otherwise("test")
        )


def filter_subset(df: DataFrame, subset: str) -> DataFrame:
    """Filter to rows whose ``split`` is included in ``subset``, a key of `SUBSETS`."""
    return df.filter(col("split").isin(*SUBSETS[subset]))
