"""Out-of-sample model evaluation: hyperparameter tuning and yearly walk-forward backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from quotemill.ml.classifiers import (
    DEFAULT_MODEL,
    DEFAULT_SETTINGS,
    Classifier,
    ModelSettings,
    classifiers_named,
)
from quotemill.ml.inputs import CATEGORIES, numeric_inputs
from quotemill.ml.training import TrainingSet
from quotemill.operators import accuracy, performance, picks
from quotemill.operators.features import FUTURE_GROWTH, LABEL, model_features
from quotemill.operators.indicators import HOLDING_BARS
from quotemill.operators.keys import union_by_name
from quotemill.operators.periods import SPLITS, SplitFractions, filter_subset
from quotemill.operators.rolling import TICKER_WINDOW_SPEC
from quotemill.operators.trades import DEFAULT_STRATEGY, Strategy
from quotemill.plans.signals import publish_report
from quotemill.plans.training import fit_and_save, scores_of, training_set
from quotemill.session import run_concurrently, stage
from quotemill.sources.inputs import Folders, open_inputs_and_workspace

TUNING_SCHEMA = (
    "model_name STRING, max_depth INT, n_estimators INT, train_rows BIGINT, validation_rows BIGINT, test_rows BIGINT, "
    "train_auc DOUBLE, validation_auc DOUBLE, is_best BOOLEAN, test_auc DOUBLE"
)


class Candidate(NamedTuple):
    """A classifier with one combination of hyperparameters."""

    model_name: str
    max_depth: int
    n_estimators: int

    @property
    def label(self) -> str:
        return "-".join(map(str, self))

    def classifier(self) -> Classifier:
        settings = ModelSettings(self.max_depth, self.n_estimators)
        return classifiers_named(self.model_name, settings=settings)[self.model_name]


CANDIDATES = (
    Candidate("DecisionTree", 4, 1),
    Candidate("DecisionTree", 10, 1),
    Candidate("RandomForest", 8, 50),
    Candidate("RandomForest", 17, 200),
    Candidate("adaboost", 1, 25),
    Candidate("adaboost", 1, 100),
)
TUNING_SHARES = SplitFractions(0.6, 0.2)


def _filter_evaluation_rows(df: DataFrame) -> DataFrame:
    """Keep all training rows, as labelled, and the rows of other splits whose future growth is known."""
    growth = coalesce(FUTURE_GROWTH, when(col("split") == "train", 0.0))
    return df.withColumn(FUTURE_GROWTH, growth).filter(col(FUTURE_GROWTH).isNotNull())


def _compute_roc_auc(scores: DataFrame) -> dict[tuple[str, str], float | None]:
    metrics = accuracy.compute_accuracy_metrics(
        _filter_evaluation_rows(scores), ["model_name", "split"]
    )
    return {(row.model_name, row.split): row.roc_auc for row in metrics.collect()}


def tune_models(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    shares: SplitFractions = TUNING_SHARES,
) -> DataFrame:
    """Select each classifier's hyperparameters by validation AUC, then refit it and evaluate it on the test split.

    Candidates are fitted on the train split only, and ties go to the first one listed. The best are refitted on the
    train and validation splits and saved as ``<model>-tuned``.
    """
    if not candidates:
        raise ValueError("There are no candidates to choose from")
    classifiers = {c.label: c.classifier() for c in candidates}
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    workspace.prices.create_if_missing(inputs.prices)
    dataset = training_set(workspace.prices.read(), inputs.market_lists, shares)

    trial_models = dataset.fitted_on(filter_subset(dataset.rows, "train")).fit(
        classifiers
    )
    workspace.report(
        "candidate_scores",
        scores_of(filter_subset(dataset.rows, "train_valid"), trial_models),
    )
    trial_auc = _compute_roc_auc(workspace.reported("candidate_scores"))
    ranked = sorted(
        candidates, key=lambda c: -(trial_auc.get((c.label, "validation")) or 0)
    )
    best_candidates = {f"{c.model_name}-tuned": c for c in reversed(ranked)}

    tuned_models = fit_and_save(
        workspace,
        dataset,
        {name: c.classifier() for name, c in best_candidates.items()},
    )
    workspace.report("tuned_scores", scores_of(dataset.rows, tuned_models))
    tuned_auc = _compute_roc_auc(
        filter_subset(workspace.reported("tuned_scores"), "test")
    )
    test_auc = {c: tuned_auc.get((name, "test")) for name, c in best_candidates.items()}

    counts = (
        _filter_evaluation_rows(dataset.rows)
        .agg(*(count_if(col("split") == name) for name in SPLITS))
        .first()
    )
    rows = [
        (
            *c,
            *counts,
            *(trial_auc.get((c.label, split)) for split in SPLITS[:2]),
            c in test_auc,
            test_auc.get(c),
        )
        for c in dict.fromkeys(candidates)
    ]
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    model: str = DEFAULT_MODEL,
    settings: ModelSettings = DEFAULT_SETTINGS,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Retrain a model on the data available at the start of each year, then score and rank that year's bars.

    To avoid look-ahead bias, a bar is used for training only once the future close that sets its label is known.
    Each model is saved as ``<model>-for-<year>``, and the threshold report covers all years' scores.
    """
    classifier = classifiers_named(model, settings=settings)[model]
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    features = model_features(inputs.prices, inputs.market_lists)
    known_in = f"if({FUTURE_GROWTH} IS NULL, NULL, lead(year, {HOLDING_BARS}) OVER ({TICKER_WINDOW_SPEC})) AS known_in"
    required_columns = [
        "date",
        "year",
        FUTURE_GROWTH,
        *numeric_inputs(features.columns),
        *CATEGORIES,
    ]
    df = stage(features.selectExpr(*required_columns, f"{LABEL} AS label", known_in))
    counts = df.groupBy("year", "known_in").count().collect()
    if not counts:
        raise ValueError("There are no bars to train on")
    n_train = {
        year: sum(n for _, label_year, n in counts if label_year and label_year < year)
        for year, _, _ in counts
    }

    def fit_and_score(year: int) -> DataFrame:
        bars = df.filter(col("year") == year).withColumn(
            "fit_rows", lit(n_train[year]).cast("bigint")
        )
        if not n_train[year]:
            return bars.withColumn("score", lit(0.0)).filter("false")
        train_df = df.filter(col("known_in") < year)
        name = f"{model}-for-{year}"
        return fit_and_save(
            workspace, TrainingSet.of(train_df, train_df), {name: classifier}
        )[name].transform(bars)

    scored_bars = union_by_name(
        *run_concurrently(spark, *(partial(fit_and_score, year) for year in n_train))
    )
    output_cols = ["date", "ticker", "label", "fit_rows", "score"]
    scores = stage(
        scored_bars.select(
            lit(f"{model}-walk-forward").alias("model_name"),
            *output_cols,
            FUTURE_GROWTH,
        )
    )
    publish_report(workspace, performance.threshold_report(scores, strategy=strategy))
    return picks.with_score_rank(scores).select(*output_cols, "score_rank")
