import numpy as np

from quarry.operators.kernel_svm import Setting, fit_machines, kernel_features, margins


def test_features_approximate_the_kernel():
    x = np.random.default_rng(0).uniform(size=(60, 19))
    for gamma in (0.01, 0.1, 1.0):
        exact = np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(axis=2))
        z = kernel_features(x, gamma, size=4096)[:, :-1]
        assert np.abs(z @ z.T - exact).max() < 0.08


def test_machine_is_a_minimum_and_learns_a_ring(spark):
    """Points inside a ring are positive, which no line separates."""
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, size=(600, 2))
    positive = (x ** 2).sum(axis=1) < 0.4
    rows = spark.createDataFrame([(r.tolist(), bool(p), i % 3) for i, (r, p) in enumerate(zip(x, positive))],
                                 "features array<double>, positive boolean, fold int").repartition(4)
    settings = [Setting(1.0), Setting(10.0, 1.0)]
    fitted = fit_machines(rows, settings, 3)
    share = fitted[fitted.fold >= 0].groupby("setting")[["right", "tested"]].sum()
    linear, kernel = share.right / share.tested
    assert kernel > 0.95 > 0.8 > linear

    best = fitted[(fitted.setting == 1) & (fitted.fold == -1)].weights.iloc[0]
    z, y = kernel_features(x, 1.0), np.where(positive, 1, -1)

    def loss(w):
        return (w[:-1] ** 2).sum() / 2 + 10 * (np.maximum(0, 1 - y * (z @ w)) ** 2).sum()

    assert all(loss(best) <= loss(best + rng.normal(size=len(best)) * 10.0 ** -k) for k in (1, 2, 3) for _ in range(20))
    got = margins(rows, settings[1], best, ["positive"]).toPandas()
    assert ((got.margin > 0) == got.positive).mean() > 0.95
