"""Correlations, portfolio risk and returns after words, on rows worked out by hand."""

import datetime as dt

import pytest

from ticklake.operators.risk import coin_correlations, day_returns, portfolio_risk
from ticklake.operators.signals import word_returns

DAY = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
TICKS = "coin string, timestamp timestamp, seq long, price double"


def daily(spark, **prices):
    """One tick at noon of every day on which the coin has a price."""
    rows = [(c, DAY + dt.timedelta(days=i), i, float(p)) for c, own in prices.items() for i, p in enumerate(own) if p]
    return spark.createDataFrame(rows, TICKS)


def test_pairs_correlate_over_common_days(spark):
    ticks = daily(spark, up=[100, 110, 132, 132], same=[1, 1.1, 1.32, 1.32], down=[100, 90, 72, 72], flat=[5, 5, 5, 5], gap=[1, None, 2, 3], new=[None, None, 4, 5])
    found = {(r.coin_a, r.coin_b): (r.days, r.correlation) for r in coin_correlations(ticks, blocks=3).collect()}
    assert found[("same", "up")] == (3, pytest.approx(1)) and found[("down", "up")] == (3, pytest.approx(-1))
    assert found[("flat", "up")] == (3, None)
    # Coins with a single common day make no pair.
    assert len(found) == 6 and not {"gap", "new"} & {c for pair in found for c in pair}
    assert coin_correlations(ticks.limit(0)).count() == 0


def test_holdings_meet_every_past_day(spark):
    returns = day_returns(daily(spark, sol=[100, 92, 92, 87.4, 96.14], ada=[None, None, None, 1, 2]))
    accounts = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "account_id long")
    valuation = spark.createDataFrame([(1, "sol", 1000.0), (2, "ada", 10.0), (2, "unknown", 5.0), (3, "sol", 0.0)], "account_id long, coin string, value double")
    found = {r.account_id: r for r in portfolio_risk(accounts, valuation, returns).collect()}
    day = DAY.date()
    assert len(found) == 4 and {r.scenarios for r in found.values()} == {4}
    assert (found[1].holdings_value, found[1].worst_day) == (1000, day + dt.timedelta(days=1))
    assert (found[1].worst_result, found[1].var_95) == pytest.approx((-80, -80))
    # A coin without a return on a day adds nothing: the first such day is the worst of an account that never lost.
    for account, value in ((2, 15), (3, 0), (4, 0)):
        r = found[account]
        assert (r.holdings_value, r.worst_day, r.worst_result, r.var_95) == (value, day + dt.timedelta(days=1), 0, 0)
    none = portfolio_risk(accounts, valuation, returns.limit(0)).first()
    assert (none.scenarios, none.worst_day, none.worst_result, none.var_95) == (0, None, None, None)


def test_second_worst_of_many_days(spark):
    moves = [-0.08, -0.05] + [0.01] * 25
    prices = [100.0]
    for move in moves:
        prices.append(prices[-1] * (1 + move))
    holding = spark.createDataFrame([(1, "sol", 1000.0)], "account_id long, coin string, value double")
    r = portfolio_risk(holding, holding, day_returns(daily(spark, sol=prices))).first()
    assert (r.scenarios, r.worst_result, r.var_95) == (27, pytest.approx(-80), pytest.approx(-50))


def test_words_before_rises_and_falls(spark):
    ticks = daily(spark, sol=[100, 110, 99], ada=[10, 5])
    noon = lambda days: DAY + dt.timedelta(days=days)
    # Made-up posts.
    rows = [
        ("sol", "Moon moon!", "soon", noon(0)),
        ("sol", "moon", None, noon(1)),
        ("ada", "Soon", "", noon(0)),
        ("ada", "late", "", noon(1)),
        ("sol", "early", "", noon(-1)),
        ("sol", "timeless", "", None),
    ]
    posts = spark.createDataFrame(rows, "coin string, title string, text string, created timestamp")
    lexicon = spark.createDataFrame([("moon", 1.5)], "token string, valence double")
    found = {r.word: (r.posts, round(r.mean_return, 9), r.valence) for r in word_returns(posts, lexicon, ticks).collect()}
    assert found == {"moon": (2, 0.0, 1.5), "soon": (2, -0.2, None)}
