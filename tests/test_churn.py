import math

import numpy as np
import pytest

from quarry.functions.distributions import chi2_sf_1
from quarry.plans import churn as C
from quarry.sources import DDL
from tests.oracle import assert_same, duck

CASES = [
    (C.churn_customers_clean, C.CHURN_CUSTOMERS_CLEAN_SQL, ["customer_id"]),
    (C.churn_rate_by_segment, C.CHURN_RATE_BY_SEGMENT_SQL, ["segment", "level"]),
    (C.churn_describe, C.CHURN_DESCRIBE_SQL, ["column_name"]),
    (C.churn_correlation_matrix, C.CHURN_CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_odd_tables(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


def test_yates_example():
    chi2 = C.yates_chi2(30, 10, 20, 20)
    assert chi2 == pytest.approx(4.32, abs=1e-9)
    assert chi2_sf_1(chi2) == pytest.approx(0.037667, abs=1e-6)


def test_chi_square_counts(spark, sf):
    got = C.churn_ab_chi_square(spark, sf).toPandas().set_index("flag")
    cust = duck(sf, "WITH " + C.CLEAN_SQL + " SELECT * FROM customers")
    g = cust[cust.gender_male == 1]
    assert got.loc["gender_male", "flag1_exited"] == int((g.exited == 1).sum())
    assert got.loc["gender_male", "flag1_stayed"] == int((g.exited == 0).sum())
    assert set(got.index) == {"gender_male", "is_active_member", "has_cr_card", "estria"}


def test_bayesian_against_sampling():
    rng = np.random.default_rng(0)
    ma, mb, md, pb = C.posterior_comparison(30, 70, 40, 60)
    a = rng.beta(31, 71, 400000)
    b = rng.beta(41, 61, 400000)
    assert ma == pytest.approx(a.mean(), abs=1e-3)
    assert mb == pytest.approx(b.mean(), abs=1e-3)
    assert pb == pytest.approx((b > a).mean(), abs=3e-3)


def test_chi2_scores_brute_force(spark, sf):
    got = C.churn_chi2_scores(spark, sf).toPandas().set_index("feature")
    cust = duck(sf, "WITH " + C.CLEAN_SQL + " SELECT *, CASE WHEN geography = 'Estria' THEN 1 ELSE 0 END AS estria FROM customers")
    cust = cust.dropna(subset=C.CHI2_FEATURES)
    n, n1 = len(cust), int((cust.exited == 1).sum())
    for f in C.CHI2_FEATURES:
        tot = cust[f].astype(float).sum()
        o1 = cust.loc[cust.exited == 1, f].astype(float).sum()
        e1, e0 = n1 / n * tot, (n - n1) / n * tot
        chi2 = (o1 - e1) ** 2 / e1 + (tot - o1 - e0) ** 2 / e0
        assert got.loc[f, "chi2"] == pytest.approx(chi2, rel=1e-9)
    assert sorted(got["rank"]) == list(range(1, len(C.CHI2_FEATURES) + 1))


def test_logistic_model_laws(spark, sf):
    got = C.churn_logistic_model(spark, sf).toPandas()
    assert got.term.iloc[0] == "intercept" and len(got) == 12
    assert np.allclose(np.exp(got.coefficient), got.odds_ratio, rtol=1e-9)


def test_roc_and_gains_laws(spark, sf):
    roc = C.churn_roc_curve(spark, sf).toPandas()
    pts = roc.sort_values(["fpr", "tpr"]).reset_index(drop=True)
    assert pts.fpr.iloc[0] == 0 and pts.tpr.iloc[0] == 0
    assert pts.fpr.iloc[-1] == pytest.approx(1) and pts.tpr.iloc[-1] == pytest.approx(1)
    # Trapezoid area recomputed from the points in threshold order.
    ordered = roc[roc.threshold.notna()].sort_values("threshold", ascending=False)
    xs = np.concatenate([[0], ordered.fpr.to_numpy()])
    ys = np.concatenate([[0], ordered.tpr.to_numpy()])
    assert roc.auc.iloc[0] == pytest.approx(np.trapezoid(ys, xs), abs=1e-12)
    gains = C.churn_gains_table(spark, sf).toPandas().sort_values("decile")
    assert list(gains.decile) == list(range(1, 11))
    assert (np.diff(gains.gain) >= -1e-12).all() and gains.gain.iloc[-1] == pytest.approx(1)
    n = gains.customers.sum()
    assert gains.cum_rows.iloc[-1] == pytest.approx(1)
    assert all(c in (math.floor(n / 10), math.ceil(n / 10)) for c in gains.customers)


def test_threshold_report(spark, sf):
    got = C.churn_threshold_report(spark, sf).orderBy("decile").toPandas()
    assert got.targeted.is_monotonic_increasing and got.recall.is_monotonic_increasing
    assert got.threshold.is_monotonic_decreasing and got.recall.iloc[-1] == 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_retention_list(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = C.churn_retention_list(spark, folder).toPandas().sort_values("rank")
    known = duck(folder, "WITH " + C.CLEAN_SQL + " SELECT customer_id, exited FROM customers")
    assert sorted(got.customer_id) == sorted(known[known.exited == 0].customer_id)
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert got.probability.is_monotonic_decreasing and got.probability.between(0, 1, inclusive="neither").all()
    assert set(got.reason) <= set(C.ATTRIBUTES)
    if len(known) >= 1000:
        assert got.probability.mean() < known.exited.mean()


def test_reason_for_leaving(spark):
    """Made-up customers: mostly inactive ones leave, so inactivity is what raises a risk."""
    rows = [(i, i, "Doe", None if i % 50 == 0 else 600 + i % 7, "Estria" if i % 3 else "Other", "male" if i % 2 else "female",
             30 + i % 5, i % 4, 100.0 * (i % 11), 1 + i % 2, 1, int(i % 8 > 2), 1000.0, int(i % 8 < 3 and i % 5 > 0 or i % 29 == 0))
            for i in range(800)]
    raw = spark.createDataFrame(rows, DDL["bank_customers"])
    got = C.risk_of_leaving(C.clean_customers(raw)).toPandas()
    inactive = got.customer_id % 8 < 3
    assert (got[inactive].reason == "is_active_member").all() and not (got[~inactive].reason == "is_active_member").any()
    assert got[inactive].probability.min() > got[~inactive].probability.max()
