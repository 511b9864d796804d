import json
import random
from datetime import datetime, timedelta

from quarry.streaming import messages as M
from quarry.streaming.trend import running_scores
from tests.oracle import duck


def _batch_messages(sf):
    rows = duck(sf, "SELECT msg_id, ts, payload FROM messages")
    out = {}
    for r in rows.itertuples():
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(obj, dict) or "text" not in obj:
            continue
        out[r.msg_id] = obj
    return out


def test_ingest_equals_batch(spark, sf):
    got = M.messages_ingest_stream(spark, sf).toPandas()
    expect = _batch_messages(sf)
    assert got.msg_id.is_unique
    assert set(got.msg_id) == set(expect)
    sample = got.sample(30, random_state=1)
    for r in sample.itertuples():
        assert r.text == expect[r.msg_id]["text"]
        assert r.lang == expect[r.msg_id].get("lang")
    # Restarting from the checkpoint appends nothing new.
    again = M.messages_ingest_stream(spark, sf).toPandas()
    assert len(again) == len(got)


def test_filters_do_not_parse_again(spark, capsys):
    """A message made up for the test is parsed once, though a filter reads what the parser found."""
    feed = spark.createDataFrame([(1, datetime(2024, 3, 1), '{"text": "quillo"}')], "msg_id long, ts timestamp, payload string")
    found = M.messages(feed)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1 and plan.count("jsonObjectKeys(") == 1
    assert [r.text for r in found.collect()] == ["quillo"]


def test_track_equals_batch(spark, sf):
    got = M.message_stream_track(spark, sf).toPandas()
    expect = {(i, t) for i, o in _batch_messages(sf).items() for t in M.TERMS if t in (o["text"] or "").lower()}
    assert set(zip(got.msg_id, got.term)) == expect


def test_classify_laws(spark, sf):
    got = M.message_stream_classify(spark, sf).toPandas()
    assert got.msg_id.is_unique
    assert set(got.confidence.round(6)) <= {0.8, 1.0}


def expected_trend(batches, window):
    """Replay labels in order of arrival, keeping every one."""
    held, out = {}, []
    for batch in batches:
        for term, i, ts, label in sorted(batch, key=lambda r: (r[2], r[1])):
            known = held.setdefault(term, [])
            known.append((ts, i, {"pos": 1, "neg": -1}[label]))
            out.append((term, i, len(known), sum(s for _, _, s in sorted(known)[-window:])))
    return sorted(out)


def test_trend_of_the_feed_equals_a_replay(spark, sf):
    got = M.message_stream_trend(spark, sf, window=20).toPandas()
    terms = M.message_stream_track(spark, sf).select("msg_id", "term")
    rows = M.message_stream_classify(spark, sf).join(terms, "msg_id").select("term", "msg_id", "ts", "label").collect()
    assert len(got) == len(rows) > 50
    assert sorted(got[["term", "msg_id", "position", "score"]].itertuples(index=False, name=None)) == expected_trend([rows], 20)


def test_trend_goes_on_after_a_restart(spark, tmp_path):
    """Labels made up for the test arrive in four files, some behind newer ones; each run starts a new query."""
    rng = random.Random(9)
    start = datetime(2024, 3, 1)
    labels = [(rng.choice("aaab"), i, start + timedelta(minutes=i - rng.choice([0, 0, 0, 90])), rng.choice(["pos", "neg"]))
              for i in range(400)]
    batches = [labels[i:i + 100] for i in range(0, 400, 100)]
    shape = "term string, msg_id long, ts timestamp, label string"
    for n, batch in enumerate(batches, 1):
        spark.createDataFrame(batch, shape).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        scores = running_scores(spark.readStream.schema(shape).parquet(f"{tmp_path}/log"), 30)
        scores.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(
            availableNow=True).start(f"{tmp_path}/trend").awaitTermination()
        got = spark.read.parquet(f"{tmp_path}/trend").select("term", "msg_id", "position", "score").collect()
        assert sorted(map(tuple, got)) == expected_trend(batches[:n], 30)


def test_small_files_share_a_batch(spark, tmp_path):
    """Five files of messages made up for the test are read together."""
    rows = spark.range(50).selectExpr("id as msg_id", "timestamp'2020-01-01' as ts", "'{\"text\": \"quillo\"}' as payload")
    rows.repartition(5).write.parquet(str(tmp_path / "messages.parquet"))
    sizes = []
    M.read_feed(spark, str(tmp_path)).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [50]
