import numpy as np
import pytest

from quarry.operators.timeseries import filter_weights, rsi
from quarry.plans import stocks as S
from tests.oracle import assert_same, duck

CASES = [
    (S.prices_ingest, S.PRICES_INGEST_SQL, ["symbol", "date"]),
    (S.price_moving_averages, S.PRICE_MOVING_AVERAGES_SQL, ["symbol", "date"]),
    (S.price_exp_moving_average, S.PRICE_EXP_MOVING_AVERAGE_SQL, ["symbol", "date"]),
    (S.price_macd, S.PRICE_MACD_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


def _filter(x, n):
    w = filter_weights(n)
    out = np.full(len(x), np.nan)
    if len(x) <= n:
        return out
    for t in range(n - 1, len(x)):
        out[t] = sum(w[j] * x[t - j] for j in range(n))
    out[:n] = out[n]
    return out


def test_filter_example():
    x = np.array([10, 11, 13, 12, 15, 14, 16], float)
    assert np.allclose(_filter(x, 3), [11.800715] * 4 + [13.065452, 13.294235, 14.879128], atol=1e-6)


def test_rsi_example(spark):
    rows = [("a", d, v) for d, v in enumerate([10, 11, 13, 12, 15, 14, 16])] + [("b", 0, 1), ("c", 0, 1), ("c", 1, 2)]
    rows += [("d", d, 5) for d in range(9)]
    df = spark.createDataFrame(rows, "symbol string, date int, close int")
    got = rsi(df, "symbol", "date", "close", 3).orderBy("symbol", "date").toPandas()
    assert np.allclose(got.rsi[:7], [85.714286] * 3 + [70.588235, 83.606557, 68.456376, 79.565217], atol=1e-6)
    assert len(got) == len(rows) and got.rsi[7:].isna().all()


def test_rsi_equals_weighted_sums(spark, sf):
    """Independent form: a mean is the seed and all later changes, each with its remaining weight."""
    got = S.price_rsi(spark, sf).toPandas()
    bars = duck(sf, "SELECT DISTINCT symbol, date, close FROM prices ORDER BY symbol, date")
    for sym, g in bars.groupby("symbol"):
        d = np.diff(g.close.to_numpy(float))
        gain, loss = np.clip(d, 0, None), np.clip(-d, 0, None)
        mine = got[got.symbol == sym].sort_values("date").rsi.to_numpy()
        for t in (0, 13, 14, 40, len(g) - 1):
            steps = max(0, t - 13)
            keep = (13 / 14) ** np.arange(steps)[::-1]
            up, down = (s[:15].sum() / 14 * (13 / 14) ** steps + (keep * s[13:13 + steps]).sum() / 14 for s in (gain, loss))
            assert np.isclose(mine[t], 100 * up / (up + down))


def test_signal_events_alternate(spark, sf):
    got = S.price_signal_events(spark, sf).toPandas().sort_values(["symbol", "date"])
    for line in ("macd", "ma"):
        for _, g in got[got.event.isin([f"{line}_up", f"{line}_down"])].groupby("symbol"):
            assert len(g) > 1 and (g.event.to_numpy()[1:] != g.event.to_numpy()[:-1]).all()
    assert {"overbought", "oversold"} <= set(got.event)


def test_panel(spark, sf):
    got = S.price_indicator_panel(spark, sf).toPandas()
    bars = duck(sf, "SELECT symbol, count(*) AS n FROM (SELECT DISTINCT * FROM prices) GROUP BY symbol")
    assert len(got) == int(np.clip(bars.n - 99, 0, None).sum())
    z = got.dropna(subset=["rsi"])
    assert ((z.rsi >= 70) == (z.zone == "overbought")).all()
    assert got.ma_100.notna().all()


def test_no_signal_on_warm_up_bars(spark, sf):
    events = S.price_signal_events(spark, sf).select("symbol", "date")
    panel = S.price_indicator_panel(spark, sf).select("symbol", "date")
    assert events.join(panel, ["symbol", "date"], "left_anti").isEmpty()


def test_rsi_of_a_long_series(spark):
    """A series far longer than one block, against the recurrence itself."""
    close = np.cumsum(np.random.default_rng(4).normal(size=5000)) + 100
    df = spark.createDataFrame([("a", i, float(c)) for i, c in enumerate(close)], "symbol string, date int, close double")
    got = rsi(df, "symbol", "date", "close").orderBy("date").toPandas().rsi.to_numpy()
    change = np.diff(close)
    up, down = np.maximum(change[:15], 0).sum() / 14, np.maximum(-change[:15], 0).sum() / 14
    want = [100 * up / (up + down)] * 14
    for c in change[13:]:
        up, down = (up * 13 + max(c, 0)) / 14, (down * 13 + max(-c, 0)) / 14
        want.append(100 * up / (up + down))
    assert np.allclose(got, want, atol=1e-9)


def test_returns_after_signals(spark, sf):
    got = S.price_signal_returns(spark, sf).toPandas().set_index("event")
    bars = S.price_indicator_panel(spark, sf).select("symbol", "date", "close").toPandas().sort_values(["symbol", "date"])
    bars["gain"] = bars.groupby("symbol").close.shift(-20) / bars.close - 1
    events = S.price_signal_events(spark, sf).select("symbol", "date", "event").toPandas().merge(bars).dropna(subset="gain")
    want = events.groupby("event").gain.agg(["size", "mean"]).loc[got.index]
    assert (got.signals == want["size"]).all() and np.allclose(got.mean_return, want["mean"])
    assert np.allclose(got.excess, want["mean"] - bars.gain.mean())
