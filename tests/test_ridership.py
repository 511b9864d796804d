import numpy as np
import pandas as pd
import pytest

from quarry.plans import ridership as T
from tests.oracle import assert_same, duck

CASES = [
    (T.turnstile_ingest, T.TURNSTILE_INGEST_SQL, None),
    (T.ridership_by_weekday_hour, T.RIDERSHIP_BY_WEEKDAY_HOUR_SQL, ["day_week", "hour"]),
    (T.ridership_by_rain_hour, T.RIDERSHIP_BY_RAIN_HOUR_SQL, ["hour", "rain"]),
    (T.average_daily_entries_by_weekday, T.AVERAGE_DAILY_ENTRIES_BY_WEEKDAY_SQL, ["weekday_num"]),
    (T.ridership_describe_by_rain, T.RIDERSHIP_DESCRIBE_BY_RAIN_SQL, ["rain"]),
    (T.ridership_histogram_by_rain, T.RIDERSHIP_HISTOGRAM_BY_RAIN_SQL, ["rain", "bin_start"]),
    (T.ridership_box_stats, T.RIDERSHIP_BOX_STATS_SQL, ["rain"]),
    (T.ridership_kernel_density, T.RIDERSHIP_KERNEL_DENSITY_SQL, ["rain", "g"]),
    (T.weather_correlation_matrix, T.WEATHER_CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (T.turnstile_calendar_labels, T.TURNSTILE_CALENDAR_LABELS_SQL, ["datetime"]),
    (T.station_entry_shares, T.STATION_ENTRY_SHARES_SQL, ["station", "latitude", "longitude"]),
    (T.station_dense_ids, T.STATION_DENSE_IDS_SQL, ["latitude", "longitude"]),
    (T.top_stations_by_entries, T.TOP_STATIONS_BY_ENTRIES_SQL, ["rank"]),
    (T.ridership_week_forecast, T.RIDERSHIP_WEEK_FORECAST_SQL, ["unit", "datetime"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[4:8], ids=[c[0].__name__ for c in CASES[4:8]])
def test_odd_tables(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


def _readings(sf):
    return duck(sf, "SELECT DISTINCT * FROM turnstiles")


def test_mann_whitney_matches_brute_force(spark, sf):
    got = T.rain_ridership_mann_whitney(spark, sf).toPandas().iloc[0]
    r = _readings(sf)
    ranks = r["entries_hourly"].rank(method="average")
    n1 = int((r.rain == 1).sum())
    n2 = int((r.rain == 0).sum())
    u = ranks[r.rain == 1].sum() - n1 * (n1 + 1) / 2
    t = r["entries_hourly"].value_counts()
    ties = float(((t ** 3) - t).sum())
    n = n1 + n2
    sigma = np.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    assert got.n_rain == n1 and got.n_dry == n2
    assert got.u_rain == pytest.approx(u)
    assert got.u_min == pytest.approx(min(u, n1 * n2 - u))
    assert got.z == pytest.approx(z)
    assert got.median_rain == pytest.approx(r[r.rain == 1].entries_hourly.median())


def test_mann_whitney_example():
    # 1, 2, 2, 5 against 2, 3, 4, 6, 7: U 4, z 1.370250, p 0.170609.
    from quarry.functions.distributions import normal_sf
    a, b = [1, 2, 2, 5], [2, 3, 4, 6, 7]
    allv = pd.Series(a + b)
    ranks = allv.rank()
    n1, n2 = 4, 5
    u = ranks[:4].sum() - n1 * (n1 + 1) / 2
    t = allv.value_counts()
    sigma = np.sqrt(n1 * n2 / 12 * (10 - ((t ** 3) - t).sum() / (9 * 8)))
    z = (abs(u - 10) - 0.5) / sigma
    assert u == 4 and z == pytest.approx(1.370250, abs=1e-6)
    assert 2 * normal_sf(z) == pytest.approx(0.170609, abs=1e-6)


def _design(df, cats, nums):
    parts = [pd.Series(1.0, index=df.index, name="const")]
    for c in cats:
        lab = df[list(c)].astype(str).agg("|".join, axis=1)
        parts.append(pd.get_dummies(lab, prefix="_".join(c), drop_first=True, dtype=float))
    parts.append(df[nums].astype(float))
    return pd.concat(parts, axis=1).to_numpy()


def _lstsq_stats(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    sse = ((y - fitted) ** 2).sum()
    r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
    return r2, np.linalg.matrix_rank(x) - 1, sse


def test_formula_regression_matches_numpy(spark, sf):
    got = T.ridership_formula_regression(spark, sf).toPandas().set_index("model")
    r = _readings(sf)
    r = r[r.tempi.notna()].reset_index(drop=True)
    x = _design(r, T.FORMULA_TERMS, T.FORMULA_NUMERIC)
    for model, y in [("linear", r.entries_hourly.to_numpy()),
                     ("quarter_power", (r.entries_hourly.to_numpy() + 1) ** 0.25)]:
        r2, p, sse = _lstsq_stats(x, y)
        assert got.loc[model, "p"] == p
        assert got.loc[model, "r2"] == pytest.approx(r2, rel=1e-7)
        assert got.loc[model, "mse"] == pytest.approx(sse / len(y), rel=1e-6)


def test_nested_models_r2_non_decreasing(spark, sf):
    got = T.ridership_nested_models(spark, sf).toPandas().sort_values("model")
    assert list(got.model) == ["m1", "m2", "m3", "m4"]
    assert (np.diff(got.r2.to_numpy()) >= -1e-12).all()
    r = _readings(sf)
    r = r[r.tempi.notna()].reset_index(drop=True)
    r2, p, _ = _lstsq_stats(_design(r, [("unit",)], []), r.entries_hourly.to_numpy())
    m1 = got[got.model == "m1"].iloc[0]
    assert m1.p == p and m1.r2 == pytest.approx(r2, rel=1e-7)


def test_seasonal_fit_residuals(spark, sf):
    got = T.daily_ridership_seasonal_fit(spark, sf).toPandas()
    assert np.allclose(got.total - got.fitted, got.residual)
    assert abs(got.residual.sum()) < 1e-6 * got.total.abs().sum()
    assert 0 <= got.r2.iloc[0] <= 1


def test_residual_histogram_counts(spark, sf):
    got = T.ridership_residual_diagnostics(spark, sf).toPandas()
    r = _readings(sf)
    assert got.readings.sum() == int(r.tempi.notna().sum())
    assert got.skewness.nunique() == 1


def test_regression_leaves_out_rows_without_weather(spark, odd):
    """Null regressors once gave a negative rank; the fit must equal one on complete rows."""
    got = T.ridership_formula_regression(spark, odd).toPandas().set_index("model").loc["linear"]
    t = duck(odd, "SELECT DISTINCT * FROM turnstiles WHERE tempi IS NOT NULL").dropna(
        subset=["precipi", "pressurei", "entries_hourly"])
    x = pd.get_dummies(t[["hour", "unit", "day_week", "fog", "conds"]].astype(str)).astype(float)
    x = np.column_stack([np.ones(len(t)), x, *((t[c] - t[c].mean()) for c in ("precipi", "tempi", "pressurei"))])
    y = t.entries_hourly.to_numpy(float)
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert (got["n"], got["p"]) == (len(t), rank - 1) and np.isclose(got["r2"], r2, atol=1e-6)


def test_nested_models_use_the_same_readings(spark, odd):
    got = T.ridership_nested_models(spark, odd).toPandas().sort_values("model")
    assert got.n.nunique() == 1 and got.r2.is_monotonic_increasing


def test_full_interactions_match_numpy(spark, odd):
    got = T.ridership_nested_models(spark, odd).toPandas().set_index("model").loc["m4"]
    r = _readings(odd)
    r = r.dropna(subset=["tempi", "precipi", "pressurei"]).reset_index(drop=True)
    r["hour_label"] = r.datetime.dt.strftime("%I:00 %p")
    terms = [("unit",), ("hour_label",), ("day_week",), ("unit", "hour_label"), ("hour_label", "day_week"), ("unit", "day_week")]
    x = _design(r, terms, ["precipi", "pressurei", "tempi"])
    x[:, -3:] -= x[:, -3:].mean(axis=0)
    r2, p, _ = _lstsq_stats(x, r.entries_hourly.to_numpy())
    assert (got.n, got.p) == (len(r), p) and got.r2 == pytest.approx(r2, rel=1e-6)


def test_forecast_beats_median(spark, sf, odd):
    got = T.ridership_week_forecast(spark, sf).toPandas()
    assert (got.entries - got.predicted).abs().mean() < (got.entries - got.baseline).abs().mean()
    assert_same(T.ridership_week_forecast(spark, odd), duck(odd, T.RIDERSHIP_WEEK_FORECAST_SQL), ["unit", "datetime"])
