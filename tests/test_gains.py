import datetime as dt

import pytest
from ticklake.plans.accounts import realized_gains

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
ORDERS = "account_id long, seq long, ts timestamp, type string, coin string, amount_usd double, price double, limit_price double"
TICKS = "coin string, timestamp timestamp, seq long, price double"


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def orders(spark, rows):
    return spark.createDataFrame([(a, s, at(s), k, c, usd, p, lim) for a, s, k, c, usd, p, lim in rows], ORDERS)


def test_gains_equal_a_queue_of_lots(spark, sf001):
    """Every stored account again, with a plain queue of lots."""
    from ticklake.plans.accounts import settled_ledger

    lots, wanted = {}, {}
    for r in settled_ledger(spark, sf001).where("status = 'FILLED'").orderBy("account_id", "seq").collect():
        own = lots.setdefault((r.account_id, r.coin), [])
        if r.trade_type == "BUY":
            own.append([r.quantity, r.price])
            continue
        left, cost = r.quantity, 0.0
        while left > 0 and own:
            some = min(left, own[0][0])
            cost, left, own[0][0] = cost + some * own[0][1], left - some, own[0][0] - some
            if own[0][0] <= 0:
                own.pop(0)
        wanted[r.account_id, r.seq] = cost
    found = {(r.account_id, r.seq): r.cost_basis for r in realized_gains(spark, sf001).collect()}
    assert wanted and found == pytest.approx(wanted, rel=1e-6, abs=1e-6)
