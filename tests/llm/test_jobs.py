"""The jobs over whole tables: ids, digests and folds against plain Python."""

import hashlib
import zlib

import pytest

from quarry.llm import jobs
from quarry.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()}


def test_fold_is_the_checksum_of_the_id(spark):
    ids = spark.createDataFrame([(i,) for i in [0, 7, -3, 2 ** 62]], "doc_id long")
    got = ids.select("doc_id", jobs.fold(ids.doc_id, 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 5 for r in got)


def test_secret_spans(spark, odd, texts):
    got = jobs.secret_spans(spark, odd).collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        formed = [s for s in spans if s[0] != "token"]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in formed) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(map(":".join, formed)).encode()).hexdigest()
        assert all(int(a) < int(b) <= len(texts[r.doc_id]) for _, a, b in spans)
    assert sum(r.n_hex + r.n_assign for r in got) > 0


def test_strings_left_match_their_digest(spark, odd, texts):
    for r in jobs.documents_without_repeated_strings(spark, odd).collect():
        size = len(texts[r.doc_id].encode())
        assert r.n_bytes == size and r.n_removed <= size
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_contamination_digest(spark, odd, texts):
    got = jobs.benchmark_contamination(spark, odd).collect()
    assert {r.doc_id for r in got} == set(texts)
    assert all(r.contaminated == (r.n_hit > 0) and (r.n_items > 0) == r.contaminated for r in got)
