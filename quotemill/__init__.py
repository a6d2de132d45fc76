"""Daily market data on Spark: load price bars, derive indicators, train classifiers and evaluate their signals."""

__version__ = "0.1.0"
