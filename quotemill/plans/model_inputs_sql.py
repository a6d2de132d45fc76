"""SQL equivalents of the model features and feature reports."""

from quotemill.plans import common_sql as sql

_LABEL = "is_positive_growth_30d_future"
_NUMERIC = """
    growth_1d growth_3d growth_7d growth_30d growth_90d growth_365d sma10 sma20 growing_moving_average
    high_minus_low_relative volatility ln_volume
""".split()
_DUMMIES = "['Month_' || month, 'Weekday_' || weekday, 'Ticker_' || ticker, 'ticker_type_' || ticker_type]"
_INDICATORS = f"""(
    SELECT part, feature, count(*) AS n_ones, avg(y) AS mean_label
    FROM (SELECT unnest([1, 2, 3, 4]) AS part, unnest({_DUMMIES}) AS feature, {_LABEL} AS y FROM {sql.FEATURES})
    GROUP BY ALL
)"""

MODEL_FEATURES = f"SELECT * FROM {sql.FEATURES}"

TRAINING_FRAME = f"""
    SELECT date, ticker, split, {_LABEL} AS label,
        {", ".join(f"if(isfinite({name}), {name}, 0) AS {name}" for name in _NUMERIC)}, {_DUMMIES} AS dummies
    FROM {sql.with_split(sql.FEATURES)}
"""

FEATURE_CATALOG = f"""
    SELECT unnest(range(1, 13))::INT AS position, unnest({_NUMERIC}) AS feature, 'numeric' AS kind,
        NULL::BIGINT AS n_ones
    UNION ALL
    SELECT (12 + row_number() OVER (ORDER BY part, feature))::INT, feature, 'dummy', n_ones FROM {_INDICATORS}
"""

SPLIT_SUMMARY = f"""
    SELECT subset, count(ticker) AS n_rows, count(DISTINCT ticker) AS n_tickers, min(date) AS first_date,
        max(date) AS last_date, n_rows - count(growth_future_30d) AS n_unknown,
        count(*) FILTER (growth_future_30d > 1) AS n_positive, avg({_LABEL}) AS positive_share
    FROM (SELECT unnest(['train', 'validation', 'test', 'train_valid', 'all']) AS subset)
    LEFT JOIN {sql.with_split(sql.FEATURES)} ON subset IN (split, 'all') OR (subset = 'train_valid' AND split <> 'test')
    GROUP BY subset
"""

_NUMERIC_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_pairs,
        if(count(DISTINCT {name}) > 1 AND count(DISTINCT {_LABEL}) > 1, corr({name}, {_LABEL}), NULL) AS correlation
    FROM features WHERE isfinite({name})""" for name in (*_NUMERIC, _LABEL)
)
LABEL_CORRELATION = f"""
    WITH features AS {sql.FEATURES}
    {_NUMERIC_CORRELATIONS}
    UNION ALL
    SELECT feature, overall.n,
        (mean_label - overall.mean) / nullif(overall.spread, 0) * sqrt(n_ones / nullif(overall.n - n_ones, 0))
    FROM (
        SELECT *, (SELECT {{'n': count(*), 'mean': avg({_LABEL}), 'spread': stddev_pop({_LABEL})}} FROM features)
            AS overall
        FROM {_INDICATORS}
    )
    ORDER BY correlation DESC NULLS LAST, feature
"""
