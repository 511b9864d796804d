import numpy as np
import pandas as pd
import pytest

from quarry.plans import baseball as B
from tests.oracle import assert_same, duck

CASES = [
    (B.baseball_tables_ingest, B.BASEBALL_TABLES_INGEST_SQL, ["table_name"]),
    (B.team_batting_metrics, B.TEAM_BATTING_METRICS_SQL, ["team_id", "year_id"]),
    (B.team_event_rates_centered, B.TEAM_EVENT_RATES_CENTERED_SQL, ["team_id", "year_id"]),
    (B.rate_trend_lines, B.RATE_TREND_LINES_SQL, ["rate"]),
    (B.team_id_recode, B.TEAM_ID_RECODE_SQL, ["team_id"]),
    (B.team_payroll_by_season, B.TEAM_PAYROLL_BY_SEASON_SQL, ["franch_id", "year_id"]),
    (B.wins_histogram_by_playoff, B.WINS_HISTOGRAM_BY_PLAYOFF_SQL, ["playoff", "bin_start"]),
    (B.player_primary_position, B.PLAYER_PRIMARY_POSITION_SQL, ["player_id"]),
    (B.player_median_salary, B.PLAYER_MEDIAN_SALARY_SQL, ["player_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[:1], ids=[c[0].__name__ for c in CASES[:1]])
def test_odd_tables(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


def test_wins_model_matches_numpy(spark, sf):
    got = B.team_wins_rate_model(spark, sf).toPandas().set_index("term")
    rates = duck(sf, "WITH " + B._RATES_SQL + " SELECT * FROM rates")
    rates[B.RATES] = rates[B.RATES] - rates.groupby("year_id")[B.RATES].transform("mean")
    x = np.column_stack([np.ones(len(rates)), rates[B.RATES].to_numpy()])
    y = rates.w.to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    sse = ((y - x @ beta) ** 2).sum()
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse / (len(y) - 6))
    for i, t in enumerate(["intercept", *B.RATES]):
        assert got.loc[t, "coefficient"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert got.loc[t, "standard_error"] == pytest.approx(se[i], rel=1e-6)
    assert got.mse.iloc[0] == pytest.approx(sse / len(y), rel=1e-8)


def test_value_residuals_and_draft(spark, sf):
    lv = B.player_lifetime_value(spark, sf).toPandas()
    assert lv.player_id.is_unique
    res = B.player_value_residuals(spark, sf).toPandas()
    assert (res.resid > 0).all()
    picks = B.roster_budget_select(spark, sf).toPandas()
    if len(picks):
        assert picks.spent.iloc[-1] <= 20_000_000
        assert picks.player_id.is_unique
        assert (np.diff(picks.spent) > 0).all()


def test_draft_rules():
    # Made-up candidates: two positions, OF has two slots.
    cands = pd.DataFrame({
        "player_id": ["a", "b", "c", "d", "e"], "pos": ["C", "C", "OF", "OF", "OF"],
        "salary": [9.0, 2.0, 5.0, 1.0, 1.0], "resid": [5.0, 1.0, 4.0, 0.5, 0.4]})
    slots = {"C": 1, "OF": 2}
    cheapest = {"C": 2.0, "OF": 1.0}
    picks = B.draft(cands, slots, cheapest, cap=12.0)
    # a (9) leaves 3 for two OF slots with reserve 2: c (5) no longer fits; d and e fit.
    assert [p[1] for p in picks] == ["a", "d", "e"]
    assert picks[-1][-1] == 11.0
    front = B._frontier(slots)(cands[cands.pos == "OF"].copy())
    assert set(front.player_id) == {"c", "d", "e"}


def test_roc_matches_sql(spark, sf):
    assert_same(B.playoff_roc_by_run_differential(spark, sf), duck(sf, B.PLAYOFF_ROC_BY_RUN_DIFFERENTIAL_SQL),
                ["threshold"])


def test_discriminant_matches_numpy(spark, sf):
    got = B.playoff_discriminant(spark, sf).toPandas().set_index(["team_id", "year_id"]).sort_index()
    split = duck(sf, "WITH " + B.PLAYOFF_SPLIT_SQL + " SELECT * FROM split")
    split["test"] = split.rn <= np.floor(split.n * 0.2 + 0.5)
    train, test = split[~split.test], split[split.test]
    x = train[["ops", "era"]].to_numpy()
    y = train.playoff.to_numpy()
    mu = {c: x[y == c].mean(axis=0) for c in (0, 1)}
    cov = sum(((x[y == c] - mu[c]).T @ (x[y == c] - mu[c])) for c in (0, 1)) / (len(x) - 2)
    inv = np.linalg.inv(cov)
    pri = {c: (y == c).mean() for c in (0, 1)}

    def dens(v, c):
        d = v - mu[c]
        return pri[c] * np.exp(-0.5 * d @ inv @ d)

    assert len(got) == len(test)
    for row in test.itertuples():
        v = np.array([row.ops, row.era])
        post = dens(v, 1) / (dens(v, 0) + dens(v, 1))
        assert got.loc[(row.team_id, row.year_id), "posterior"] == pytest.approx(post, rel=1e-9)


def test_playoff_model_outputs(spark, sf):
    lr = B.playoff_logistic_model(spark, sf).toPandas()
    assert ((lr.probability > 0) & (lr.probability < 1)).all()
    assert ((lr.probability > 0.5).astype(int) == lr.predicted).all()


def test_playoff_trees_beat_guessing(spark, sf):
    from quarry.session import output_path
    got = B.playoff_tree_comparison(spark, sf).toPandas()
    assert set(got.model) == {"tree", "boosted"} and got.groupby("model").size().nunique() == 1
    assert got.probability.between(0, 1).all() and (got.predicted == (got.probability > 0.5)).all()
    report = spark.read.parquet(output_path(spark, "playoff_tree_comparison", "report", sf)).toPandas()
    assert (report.auc > 0.6).all()
