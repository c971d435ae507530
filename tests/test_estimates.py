"""Check reports that have no SQL equivalent against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from firmpulse.plans.networks.identity import fuzzy_match_names
from firmpulse.plans.prices import queries as prices
from firmpulse.statements import build_statement
from tests.building import make_bar, make_df, write_tables
from tests.comparing import assert_same_rows, run_sql


def run_sql_to_pandas(name, data_dir):
    columns, rows = run_sql(build_statement(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def test_fuzzy_match_tolerates_case_differences_and_typos(spark):
    companies = [
        "Acme AG",
        "ACME AG",
        "Acme AG",
        "Börde Werke",
        "Börde Werft",
        "Zeta Holding",
        "X",
        "N/A",
        None,
    ]
    expected = [
        ("Acme AG", "Acme AG", 0, 2),
        ("acme ag", "ACME AG", 0, 2),
        ("Borde Werke", "Börde Werke", 1, 1),
        ("Börde Werfe", "Börde Werft", 1, 2),
        ("eZta Holding", "Zeta Holding", 2, 1),
        (" Zeta Holding ", "Zeta Holding", 2, 1),
        ("NA", "X", 2, 1),
        ("Zeta Hold", None, None, 0),
    ]
    aliases_df = make_df(
        spark, "company_aliases", [row[:1] for row in expected * 2] + [("",), (None,)]
    )
    assert_same_rows(
        fuzzy_match_names(
            aliases_df, make_df(spark, "companies", [("1", name) for name in companies])
        ),
        expected,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    returns = run_sql_to_pandas("regional_returns", data_dir)
    groups = returns.groupby(
        ["stock_region", returns["trade_date"].map(lambda day: day.replace(day=1))]
    )["daily_return"]
    estimates = prices.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for region, month, n_returns, *quantiles in estimates:
        values = np.sort(groups.get_group((region, month)))
        assert n_returns == len(values)
        for probability, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            ranks = np.flatnonzero(np.isclose(values, estimate, rtol=0, atol=1e-12)) + 1
            assert np.abs(ranks - probability * n_returns).min() <= 1 + n_returns / 1000


def test_price_peers_are_the_most_correlated_symbols(spark, data_dir):
    returns = run_sql_to_pandas("priced_bars", data_dir).dropna(subset="daily_return")
    returns_by_symbol = returns.pivot(
        index="trade_date", columns="symbol", values="daily_return"
    )
    exact_corr = (
        returns_by_symbol.loc[:, returns_by_symbol.count() >= 60]
        .clip(-0.2, 0.2)
        .fillna(0)
        .corr()
    )
    peers = prices.approx_price_peers(spark, data_dir).collect()

    assert len(peers) == 5 * len(exact_corr)
    for symbol, rank_no, peer, correlation in peers:
        assert correlation == pytest.approx(exact_corr.loc[symbol, peer])
        assert correlation == pytest.approx(
            exact_corr[symbol].drop(symbol).nlargest(5).iloc[rank_no - 1]
        )


def test_short_and_constant_series_have_no_peers(spark, tmp_path):
    series_specs = {"A": (70, 1), "B": (70, -1), "FLAT": (70, 0), "SHORT": (60, 1)}
    bars = [
        make_bar(symbol, day, 100 + amplitude * (day % 2))
        for symbol, (n_days, amplitude) in series_specs.items()
        for day in range(n_days)
    ]
    peers_df = prices.approx_price_peers(spark, write_tables(tmp_path, daily_bars=bars))
    assert_same_rows(peers_df, [("A", 1, "B", -1.0), ("B", 1, "A", -1.0)])


def test_finds_dual_listings_when_symbols_exceed_exact_comparison_limit(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    returns = np.tile(rng.normal(0, 0.02, (350, 70)), (2, 1)) + rng.normal(
        0, 0.003, (700, 70)
    )
    bars = [
        make_bar(str(n), day, price)
        for (n, day), price in np.ndenumerate(100 * np.cumprod(1 + returns, axis=1))
    ]
    top_peers = (
        prices.approx_price_peers(spark, write_tables(tmp_path, daily_bars=bars))
        .where("rank_no = 1")
        .collect()
    )
    assert (
        sum(abs(int(symbol) - int(peer)) == 350 for symbol, _, peer, _ in top_peers)
        >= 0.95 * 700
    )
