import pytest

from quarry.plans import crime as C
from tests.oracle import assert_same, duck

CASES = [
    (C.incidents_ingest, C.INCIDENTS_INGEST_SQL, None),
    (C.incident_date_features, C.INCIDENT_DATE_FEATURES_SQL, None),
    (C.incident_address_features, C.INCIDENT_ADDRESS_FEATURES_SQL, ["address"]),
    (C.incident_rotated_coordinates, C.INCIDENT_ROTATED_COORDINATES_SQL, ["x", "y"]),
    (C.incident_landmark_distances, C.INCIDENT_LANDMARK_DISTANCES_SQL, ["x", "y"]),
    (C.address_target_encoding, C.ADDRESS_TARGET_ENCODING_SQL, ["address", "category"]),
    (C.address_log_ratio_encoding, C.ADDRESS_LOG_RATIO_ENCODING_SQL, ["address", "category"]),
    (C.incident_level_counts, C.INCIDENT_LEVEL_COUNTS_SQL, ["column_name", "value"]),
    (C.incident_label_codes, C.INCIDENT_LABEL_CODES_SQL, ["column_name", "value"]),
    (C.incident_stratified_split, C.INCIDENT_STRATIFIED_SPLIT_SQL, ["incident_id", "category"]),
    (C.incident_position_sample, C.INCIDENT_POSITION_SAMPLE_SQL, ["incident_id", "category"]),
    (C.district_prior_log_loss, C.DISTRICT_PRIOR_LOG_LOSS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[:3] + CASES[7:9], ids=[c[0].__name__ for c in CASES[:3] + CASES[7:9]])
def test_odd_tables(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


def test_log_ratio_example():
    import math
    # Six A and two B at one address, C = 2: A gets ln(6/8) − ln(1/2).
    assert math.log(6 / max(5, 8)) - math.log(1 / 2) == pytest.approx(0.405465, abs=1e-6)


@pytest.mark.parametrize("job,sql,key", [
    (C.incident_neighbour_shares, C.INCIDENT_NEIGHBOUR_SHARES_SQL, ["incident_id", "x", "y", "k", "category"]),
    (C.incident_neighbour_distances, C.INCIDENT_NEIGHBOUR_DISTANCES_SQL, ["incident_id", "x", "y", "category"]),
], ids=["shares", "distances"])
def test_neighbours_match_brute_force(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


def test_knn_small_grid(spark):
    # Made-up points: a dense cluster, a far point, and exact ties in distance.
    import numpy as np
    from quarry.operators.neighbours import knn_positions
    rng = np.random.default_rng(3)
    pts = [(i, "A" if i % 3 else "B", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (300, 2)))]
    pts += [(1000, "C", 50.0, 50.0), (1001, "C", 1.0, 0.0), (1002, "A", -1.0, 0.0), (1003, "B", 0.0, 1.0)]
    refs = spark.createDataFrame(pts, "incident_id long, category string, x double, y double")
    qs = spark.createDataFrame([(0.0, 0.0), (49.0, 49.0), (10.0, -10.0)], "x double, y double")
    got = knn_positions(qs, refs, 7, ["incident_id", "category"], per_cell=1.0).toPandas()
    for qx, qy in [(0.0, 0.0), (49.0, 49.0), (10.0, -10.0)]:
        d = sorted((np.hypot(x - qx, y - qy), i, c) for i, c, x, y in pts)[:7]
        g = got[(got.x == qx) & (got.y == qy)].sort_values("rank")
        assert list(g.incident_id) == [i for _, i, _ in d]
        assert np.allclose(g.distance, [v for v, _, _ in d])


def test_cells_stay_small_where_positions_crowd(spark):
    # Made-up points: a crowd and one point far away.
    import numpy as np
    from quarry.operators.neighbours import _grid
    xy = np.r_[np.random.default_rng(8).random((2000, 2)), [[1000.0, 1000.0]]]
    x0, y0, cell, _, _ = _grid(spark.createDataFrame(xy.tolist(), "x double, y double"), "x", "y", 4.0)
    _, held = np.unique(np.floor((xy - [x0, y0]) / cell), axis=0, return_counts=True)
    assert (held ** 2).sum() / held.sum() < 16


def test_location_clusters_laws(spark, sf):
    import numpy as np
    got = C.incident_location_clusters(spark, sf).toPandas().sort_values("cluster_id")
    pts = duck(sf, "WITH " + C.CLEAN_SQL + " SELECT x, y FROM clean")
    assert len(got) == 12 and got["size"].sum() == len(pts) and (got["size"] > 0).all()
    c = got[["cx", "cy"]].to_numpy()
    d = ((pts[["x", "y"]].to_numpy()[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    for i in range(12):
        mean = pts[["x", "y"]].to_numpy()[assign == i].mean(axis=0)
        assert np.allclose(mean, c[i], rtol=1e-6)
    assert list(got.sort_values(["cx", "cy"]).cluster_id) == list(range(12))


def test_cluster_distances_given_centres(spark, sf):
    import numpy as np
    centres = [(-123.3, 38.4), (-123.2, 38.5), (-123.25, 38.45)]
    got = C.incident_cluster_distances(spark, sf, centres).toPandas()
    pos = duck(sf, "WITH " + C.CLEAN_SQL + " SELECT DISTINCT x, y FROM clean")
    assert len(got) == 3 * len(pos)
    g = got.sort_values(["x", "y", "cluster_id"])
    d = np.hypot(g.x - np.array([centres[i][0] for i in g.cluster_id]), g.y - np.array([centres[i][1] for i in g.cluster_id]))
    assert np.allclose(g.distance, d)
    assert (got.groupby(["x", "y"]).nearest.sum() == 1).all()


def test_pca_matches_numpy(spark, sf):
    import numpy as np
    got = C.incident_feature_pca(spark, sf).toPandas()
    df = duck(sf, "WITH " + C.CLEAN_SQL + """ SELECT x, y, year(dates) AS year, month(dates) AS month,
              hour(dates) AS hour, minute(dates) AS minute, isodow(dates) - 1 AS weekday FROM clean""")
    x = df[C.PCA_FEATURES].to_numpy(float)
    vals = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    ratio = got.drop_duplicates("component").sort_values("component").explained_ratio.to_numpy()
    assert np.allclose(ratio, vals / vals.sum(), atol=1e-9)


def test_cluster_distances_use_saved_centres(spark, sf):
    centres = C.incident_location_clusters(spark, sf).toPandas().sort_values("cluster_id")
    got = C.incident_cluster_distances(spark, sf).toPandas()
    assert set(got.cluster_id) == set(range(12))
    assert (got.groupby(["x", "y"]).nearest.sum() == 1).all()
    sizes = got[got.nearest].merge(
        duck(sf, "WITH " + C.CLEAN_SQL + " SELECT x, y, count(*) AS n FROM clean GROUP BY x, y"), on=["x", "y"])
    assert sizes.groupby("cluster_id").n.sum().reindex(range(12)).tolist() == centres["size"].tolist()


def test_district_arrests(spark, sf, odd):
    for data in (sf, odd):
        assert_same(C.district_arrest_report(spark, data), duck(data, C.DISTRICT_ARREST_REPORT_SQL), ["pd_district"])
