"""Properties over generated ticks: idempotent cleaning, bounded RSI, partition independence."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticklake.operators import indicators as I
from ticklake.operators.cleaning import clean_ticks, series_ticks

PRICES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(-1.0),
    st.just(0.0),
    st.floats(min_value=1e-6, max_value=1e6, allow_nan=False),
)
METRIC = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False))
ROW = st.tuples(st.sampled_from(["a", "b", "A", "b ", None]), PRICES, METRIC, METRIC, st.integers(0, 5000))
SCHEMA = "seq long, coin string, price double, market_cap double, vol_24h double, change_24h double, sentiment double, timestamp timestamp"
T0 = dt.datetime(2026, 3, 1)


def _ticks(spark, rows):
    # Made-up ticks with the dirt cleaning must handle: null, NaN and negative prices.
    data = [(i, c, p, m, v, m, v, T0 + dt.timedelta(seconds=s)) for i, (c, p, m, v, s) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _bag(df):
    return sorted(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=40))
def test_cleaning_is_idempotent(spark, rows):
    once = clean_ticks(_ticks(spark, rows))
    twice = clean_ticks(once.drop("date"))
    assert _bag(once) == _bag(twice)
    assert all(r.price > 0 and not math.isnan(r.price) for r in once.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=0.01, max_value=1000.0, allow_nan=False), min_size=15, max_size=60))
def test_rsi_stays_between_0_and_100(spark, prices):
    rows = [(i, "c", T0 + dt.timedelta(minutes=i), float(p)) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "seq long, coin string, timestamp timestamp, price double")
    values = [r.rsi for r in I.rsi(df).collect() if r.rsi is not None]
    assert all(0.0 <= v <= 100.0 for v in values)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=5, max_size=60), st.integers(1, 7))
def test_results_do_not_depend_on_input_partitioning(spark, rows, parts):
    ticks = series_ticks(_ticks(spark, rows)).select(*I.BASE_COLUMNS)
    one = I.moving_averages(ticks.coalesce(1))
    many = I.moving_averages(ticks.repartition(parts))
    assert _bag(one) == _bag(many)
