import pytest

from quotemill.operators import price_stats
from quotemill.operators.companies import clean_listings
from quotemill.operators.periods import TimeSplit
from quotemill.plans import exploration, model_inputs
from quotemill.schemas import BAR_SCHEMA, COMPANY_SCHEMA
from tests.support import INF, assert_same_rows, make_bars, column, day


@pytest.mark.parametrize(
    ("n_days", "train_end", "validation_end"), [(12, 7, 9), (91, 63, 76), (1, 0, 0)]
)
def test_time_split_derives_boundaries_from_date_range(
    spark, n_days, train_end, validation_end
):
    split = TimeSplit.of(spark.createDataFrame(make_bars([1.0] * n_days), BAR_SCHEMA))
    assert split == TimeSplit(day(train_end), day(validation_end))


def test_yearly_averages_filter_by_sector_and_ticker(spark):
    bars_df = spark.createDataFrame(
        make_bars([1.0, 2.0], "A") + make_bars([6.0], "B") + make_bars([9.0], "^I"),
        BAR_SCHEMA,
    )
    companies_df = spark.createDataFrame(
        [(ticker, None, "Tech", None, None, None) for ticker in "AB"], COMPANY_SCHEMA
    )
    assert_same_rows(
        price_stats.yearly_averages(bars_df, companies_df, ["Tech"]),
        [(2024, "Tech", 3.0)],
    )
    assert_same_rows(
        price_stats.yearly_averages(bars_df, companies_df, ["Tech"], ["A", "^I"]),
        [(2024, "Tech", 1.5)],
    )
    assert_same_rows(
        price_stats.yearly_averages(bars_df, companies_df, ["Market Indexes"]),
        [(2024, "^I", 9.0)],
    )


def test_clean_listings_accepts_raw_scraped_headers(spark):
    headers = [
        "Symbol",
        "Security",
        "GICS Sector",
        "Headquarters Location",
        "Date added",
        "Founded",
    ]
    raw_df = spark.createDataFrame(
        [("AB.C", "Abc", "Media", "Town, Region", "2001", "1987 (1950)")], headers
    )
    assert_same_rows(
        clean_listings(raw_df, keep=()),
        [("AB-C", "Abc", "Media", "Region", 1987, "2001")],
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.sector_counts,
        exploration.sector_coverage,
        model_inputs.label_correlation,
    ],
)
def test_rankings_are_sorted_descending_with_nulls_last(spark, small_data, job):
    values = [row[-1] for row in job(spark, small_data).collect()]
    assert values == sorted(values, key=lambda value: INF if value is None else -value)
