"""Build the model features and label, and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.ml import inputs as model_input
from quotemill.ml.training import report_split
from quotemill.operators import features
from quotemill.operators.periods import (
    DEFAULT_SPLIT_FRACTIONS,
    SplitFractions,
    TimeSplit,
)
from quotemill.session import stage
from quotemill.sources.inputs import Folders, Inputs


def model_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return every stored bar with its features and a label for whether the close is higher 30 bars later."""
    inputs = Inputs(spark, data_dir)
    return features.model_features(inputs.prices, inputs.market_lists)


def training_frame(
    spark: SparkSession,
    data_dir: Folders,
    shares: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
) -> DataFrame:
    """Build the model input: cleaned numeric features, active dummy variables, the label and a time-based split."""
    prices = Inputs(spark, data_dir).prices
    split = TimeSplit.of(prices, shares)
    report_split(prices, split)
    return model_input.training_rows(model_features(spark, data_dir), split)


def feature_catalog(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the model inputs in order: the numeric features, then one dummy variable per category value."""
    return model_input.catalog(model_features(spark, data_dir)).drop("source", "level")


def split_summary(
    spark: SparkSession,
    data_dir: Folders,
    shares: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
) -> DataFrame:
    """Report the size, date range and class balance of the train, validation, test and combined subsets."""
    prices = Inputs(spark, data_dir).prices
    return model_input.subset_summary(prices, TimeSplit.of(prices, shares))


def label_correlation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the correlation between the label and each feature, including dummy variables."""
    features_df = model_features(spark, data_dir)
    required_columns = [
        *model_input.numeric_inputs(features_df.columns),
        *model_input.CATEGORIES,
        features.LABEL,
    ]
    return model_input.label_correlations(stage(features_df.select(*required_columns)))
