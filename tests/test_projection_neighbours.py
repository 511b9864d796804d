import numpy as np
import pytest
from quarry.plans import crime as C


def distances(a, b, cosine):
    if cosine:
        a, b = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) for x in (a, b))
        return 1 - a @ b.T
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))


def test_incident_neighbours(spark, sf):
    got = C.incident_feature_neighbours(spark, sf).toPandas()
    asked = C.incidents(spark, sf).where("category is null").select("incident_id", "dates", "x", "y").distinct().count()
    assert len(got) == 40 * asked and set(got.metric) == {"euclidean", "cosine"}
    assert (got.sort_values("rank").groupby(["incident_id", "dates", "x", "y", "metric"]).distance.diff().dropna() >= 0).all()
