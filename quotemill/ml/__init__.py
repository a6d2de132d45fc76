"""Classifiers that predict whether a ticker closes higher 30 bars later.

Tickers are one-hot encoded. MLlib's trees expand each row to a dense feature vector, so their cost scales with
bars times tickers, and MLlib has no AdaBoost. This package stores the one-hot features sparsely and fits trees
from class counts that Spark aggregates over all rows, so the cost scales only with the number of bars.
"""
