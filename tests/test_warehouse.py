"""Tests for loading the warehouse from each source, rejecting malformed input, and querying the loaded data."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from quotemill.plans import common_sql as sql
from quotemill.plans import exploration, signals, warehouse
from quotemill.sources.inputs import MissingColumnsError
from quotemill.sources.workspace import Workspace
from tests.support import day, make_timestamp


def make_quote(quote_id, ticker, day_offset, close, fetch_offset=0):
    return (
        quote_id,
        1,
        make_timestamp(fetch_offset),
        day(day_offset),
        ticker,
        close,
        close,
        close,
        close,
        100,
    )


def page(*companies):
    """Build a mock HTML table of index constituents from (ticker, sector) pairs."""
    header = "<tr><th>Symbol<th>Sector<th>Founded<th>Security<th>Headquarters Location<th>Date added"
    return f"<table>{header}" + "".join(
        f"<tr><td>{ticker}<td>{sector}<td>1999" for ticker, sector in companies
    )


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tickers_data"):
        warehouse.YearlyQuery().answer(Workspace.at(spark, tmp_path))
    with pytest.raises(FileNotFoundError, match="tickers_prices"):
        exploration.yearly_avg_by_ticker(spark, tmp_path)


def test_rejects_model_scores_without_score_column(spark, small_data, tmp_path):
    scores = pq.read_table(f"{small_data}/model_scores.parquet").drop_columns("score")
    pq.write_table(scores, tmp_path / "model_scores.parquet")
    for job in (signals.threshold_report, signals.compare_strategies):
        with pytest.raises(MissingColumnsError, match="score"):
            job(spark, [tmp_path, small_data])
