"""Test IQR fences, distributions and correlations against hand-computed and brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from candlemill.operators import correlation, distributions, outliers
from candlemill.operators.peers import peer_correlation
from candlemill.queries import exploration
from candlemill.sources.tables import read_bars
from tests.support import (
    assert_same_rows,
    bar_rows,
    make_bars_df,
    column,
    random_walk,
    run_duckdb_query,
)


def make_closes_df(spark, values):
    return make_bars_df(spark, bar_rows("AAA", values))


def make_returns_df(spark, values):
    return make_closes_df(spark, values).withColumnRenamed("close", "log_ret")


def returns_by_symbol(tables):
    returns_pdf = (
        run_duckdb_query("returns_volatility", tables)
        .to_pandas()
        .dropna(subset="log_ret")
    )
    return {
        symbol: group.to_numpy()
        for symbol, group in returns_pdf.groupby("symbol").log_ret
    }


def assert_rank_is_near(estimate, values, quantile):
    values, n = np.sort(values), len(values)
    ranks = np.clip(
        [math.floor((quantile - 0.001) * n), math.ceil((quantile + 0.001) * n) + 1],
        1,
        n,
    )
    lower_bound, upper_bound = values[ranks - 1]
    assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_quartiles_are_interpolated(spark):
    fences = outliers.iqr_fences(make_closes_df(spark, [1, 2, None, 3, 4])).first()
    assert (fences.q1, fences.q3) == (1.75, 3.25)


@pytest.mark.parametrize("last, found", [(7, []), (100, [(5, "high")])])
def test_outliers_are_strictly_outside_iqr_fences(spark, last, found):
    outliers_df = outliers.iqr_outliers(make_closes_df(spark, [1, 2, None, 3, 4, last]))
    assert outliers_df.select("position", "side").collect() == found


def test_count_outliers_supports_custom_column(spark):
    bars_df = make_bars_df(spark, bar_rows("AAA", [1] * 5, [1, 2, 3, 4, 100]))
    assert outliers.count_outliers(bars_df, "volume").first() == (
        "AAA",
        5,
        2,
        4,
        2,
        -1,
        7,
        1,
    )


@pytest.mark.parametrize(
    "values, filled",
    [([1, 2, 3, 4, 100], {0: 2, 1: 2, 49: 1}), ([0.3, 0.3, None], {25: 2})],
)
def test_histogram_bin_counts(spark, values, filled):
    counts = column(
        distributions.histogram(make_returns_df(spark, values)), "n", order="bin"
    )
    assert counts == [filled.get(bin_index, 0) for bin_index in range(50)]


def test_density_matches_hand_computed_value(spark):
    density_df = distributions.density(make_returns_df(spark, [-1, 0, 1]), points=3)
    assert column(density_df, "density", order="point")[1] == approx(0.318156, abs=1e-6)


def test_density_is_empty_for_constant_returns(spark):
    returns_df = make_returns_df(spark, [2, 2, None])
    assert distributions.density(returns_df).isEmpty()
    assert distributions.market_density(returns_df).isEmpty()


def test_correlation_drops_nulls_pairwise_and_is_null_for_constant_column(spark):
    bars_df = make_bars_df(spark, bar_rows("AAA", [1, 2, 4, 5], [1, None, 3, 9]))
    matrix_df = correlation.correlation_matrix(
        bars_df.withColumn("flat", lit(0.1)).repartition(3), ["close", "volume", "flat"]
    )
    cells = {(row.col_a, row.col_b): (row.n, row.corr) for row in matrix_df.collect()}
    assert len(cells) == 9
    assert cells["close", "volume"] == cells["volume", "close"] == (3, approx(0.846154))
    assert cells["close", "flat"] == cells["flat", "flat"] == (4, None)


def test_peer_correlation_is_independent_of_block_size(spark, awkward_tables):
    peers_df = peer_correlation(read_bars(spark, awkward_tables), block_symbols=5)
    assert_same_rows(peers_df, run_duckdb_query("peer_correlation", awkward_tables))


def test_symbols_with_same_start_date_share_a_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "candlemill.operators.peers.new_folder", lambda *_: str(tmp_path)
    )
    walks = {f"S{i}": random_walk(300 if i % 2 else 70, i) for i in range(12)}
    rows = [
        row
        for symbol, walk in walks.items()
        for row in bar_rows(symbol, walk, end="2024-09-30")
    ]
    assert peer_correlation(make_bars_df(spark, rows), block_symbols=6).count() == 60
    lengths_df = (
        spark.read.parquet(str(tmp_path)).selectExpr("block", "size(day)").distinct()
    )
    assert sorted(lengths_df.collect()) == [(0, 299), (1, 69)]


def test_peer_with_constant_returns_on_overlapping_dates_is_excluded(spark):
    rows = bar_rows(
        "STEADY", random_walk(70, 1) + [2.0**i for i in range(70)], end="2024-09-30"
    )
    rows += bar_rows("RECENT", random_walk(65, 2), end="2024-09-30")
    rows += bar_rows("OTHER", random_walk(140, 3), end="2024-09-30")
    peers = peer_correlation(make_bars_df(spark, rows)).collect()
    pairs = {frozenset((row.symbol, row.peer)) for row in peers}
    assert pairs == {frozenset(("STEADY", "OTHER")), frozenset(("RECENT", "OTHER"))}


def test_approx_trade_fences_are_within_tolerance_with_exact_counts(spark, tables):
    prices_by_symbol = (
        run_duckdb_query("valid_trades", tables).to_pandas().groupby("symbol").price
    )
    rows = exploration.approx_trade_fences(spark, tables).collect()
    assert sorted(row.symbol for row in rows) == sorted(prices_by_symbol.groups)
    for row in rows:
        prices = prices_by_symbol.get_group(row.symbol)
        iqr = row.q3 - row.q1
        assert_rank_is_near(row.q1, prices, 0.25)
        assert_rank_is_near(row.q3, prices, 0.75)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - 1.5 * iqr,
            row.q3 + 1.5 * iqr,
        )
        assert row.n == len(prices)
        assert (
            row.n_outliers == (~prices.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_feature_summary_is_within_tolerance(spark, tables):
    features_pdf = run_duckdb_query("feature_table", tables).to_pandas()
    rows = exploration.approx_feature_summary(spark, tables).collect()
    assert len(rows) == 14
    for row in rows:
        values = features_pdf[row.feature][np.isfinite(features_pdf[row.feature])]
        expected = len(values), values.mean(), values.min(), values.max()
        assert (row.n, row.mean, row.min_value, row.max_value) == approx(
            expected, rel=1e-9
        )
        for estimate, quantile in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
            assert_rank_is_near(estimate, values, quantile)


def test_approx_market_density_is_close_to_exact_kde(spark, tables):
    returns = np.concatenate(list(returns_by_symbol(tables).values()))
    density_pdf = (
        exploration.approx_market_density(spark, tables).toPandas().sort_values("point")
    )
    mean, stddev = returns.mean(), returns.std(ddof=1)

    def gaussian_kernel(distance, bandwidth):
        return np.exp(-0.5 * (distance / bandwidth) ** 2) / (
            bandwidth * math.sqrt(math.tau)
        )

    x = np.linspace(mean - 5 * stddev, mean + 5 * stddev, 200)
    expected = gaussian_kernel(
        x[:, None] - returns, stddev * len(returns) ** -0.2
    ).mean(axis=1)
    assert set(density_pdf.n) == {len(returns)}
    np.testing.assert_allclose(density_pdf.x, x, atol=1e-12)
    np.testing.assert_allclose(
        density_pdf.normal_density, gaussian_kernel(x - mean, stddev)
    )
    np.testing.assert_allclose(
        density_pdf.density, expected, rtol=1e-3, atol=1e-6 * expected.max()
    )


def test_t_distribution_fit_maximizes_log_likelihood(spark, tables):
    def loglik(values, location, scale, dof):
        log_norm = (
            math.lgamma((dof + 1) / 2)
            - math.lgamma(dof / 2)
            - math.log(math.pi * dof) / 2
        )
        mean_log_term = np.log1p(((values - location) / scale) ** 2 / dof).mean()
        return log_norm - math.log(scale) - (dof + 1) / 2 * mean_log_term

    returns = {
        symbol: values
        for symbol, values in returns_by_symbol(tables).items()
        if len(values) >= 100
        and 2 * np.unique_counts(values).counts.max() < len(values)
    }
    fits = exploration.fit_return_tails(spark, tables).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(returns)
    deltas = (
        np.random.default_rng(0).normal(size=(600, 3))
        * np.geomspace(1e-4, 2, 600)[:, None]
    )
    for fit in fits:
        values = returns[fit.symbol]
        z = (values - values.mean()) / values.std()
        normal_loglik = np.mean(
            -0.5 * z**2 - math.log(values.std() * math.sqrt(math.tau))
        )
        assert fit.normal_loglik == approx(normal_loglik)
        assert fit.t_loglik == approx(
            loglik(values, fit.t_location, fit.t_scale, fit.t_dof)
        )
        assert 2 <= fit.t_dof <= 100
        for d_loc, d_log_scale, d_log_dof in deltas:
            dof = np.clip(fit.t_dof * math.exp(3 * d_log_dof), 2, 100)
            params = (
                fit.t_location + d_loc * fit.t_scale,
                fit.t_scale * math.exp(d_log_scale),
                dof,
            )
            assert loglik(values, *params) <= fit.t_loglik + 1e-8
