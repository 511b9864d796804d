"""The social feed as Structured Streaming jobs: ingest, term tracking, sentiment
labelling with the saved vote model, and the per-term sentiment trend.

Every job reads the message table as a stream, writes through checkpointed
file sinks (exactly-once appends that survive a restart), runs until the
available input is consumed, and returns the sink table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_tokens
from quarry.operators.frames import calculated_once
from quarry.operators.parallel import parallel_map
from quarry.session import is_written, output_path, table_path
from quarry.sources import schema
from quarry.streaming.trend import OUTPUT, keep_state_on_disk, running_scores

# Terms followed in the feed.
TERMS = ["zephyrine", "novaline", "quillo"]

PAYLOAD = (
    "id LONG, created_at STRING, text STRING, lang STRING, "
    "user STRUCT<handle: STRING, followers: LONG>, reshared BOOLEAN, _corrupt_record STRING"
)


def read_feed(spark: SparkSession, data_dir: str, bytes_per_batch: int = 512 << 20) -> DataFrame:
    """The message table as a streaming source.

    A micro-batch takes files up to ``bytes_per_batch`` in all, so a feed that
    arrives in many small files does not pay for a batch with each of them.

    The file name is given as a one-file glob (``messages.[p]arquet``): the file
    source treats a plain single-file path as its partition base folder.
    """
    path = table_path(data_dir, "messages")
    glob = path[: -len("parquet")] + "[p]arquet"
    return spark.readStream.schema(schema("messages")).option("maxBytesPerTrigger", bytes_per_batch) \
        .parquet(glob)


def parse(feed: DataFrame) -> DataFrame:
    """Parse payloads; ``kind`` is 'bad' (not JSON), 'notice' (no text field) or 'message'."""
    parsed = feed.withColumns({"__j": F.from_json("payload", PAYLOAD, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}), "__keys": F.json_object_keys("payload")})
    keys = F.col("__keys")
    kind = F.when(F.col("__j").isNull() | F.col("__j._corrupt_record").isNotNull() | keys.isNull(), "bad") \
        .when(~F.array_contains(keys, "text"), "notice").otherwise("message")
    created = F.try_to_timestamp(F.substring(F.col("__j.created_at"), 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return calculated_once(parsed.select(
        "msg_id", "ts", "payload", kind.alias("kind"), created.alias("created_at"),
        F.col("__j.text").alias("text"), F.col("__j.lang").alias("lang"), F.col("__j.user.handle").alias("handle")))


def _run(stream: DataFrame, spark: SparkSession, job: str, name: str, data_dir: str) -> str:
    keep_state_on_disk(spark)
    path = output_path(spark, job, name, data_dir, growing=True)
    query = stream.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", output_path(spark, job, f"_checkpoints/{name}", data_dir, growing=True)) \
        .trigger(availableNow=True).start(path)
    query.awaitTermination()
    return path


def messages(feed: DataFrame) -> DataFrame:
    """Parsed messages with text, one per msg_id however late a redelivery arrives
    (the state store keeps the ids seen)."""
    return parse(feed).filter(F.col("kind") == "message").dropDuplicates(["msg_id"])


def messages_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest the feed: unparseable payloads to a quarantine, notices to
    their own table, messages appended once per msg_id."""
    parsed = parse(read_feed(spark, data_dir))
    tables = {
        "messages": messages(read_feed(spark, data_dir)).select("msg_id", "ts", "created_at", "text", "lang", "handle"),
        "quarantine": parsed.filter(F.col("kind") == "bad").select("msg_id", "ts", "payload"),
        "notices": parsed.filter(F.col("kind") == "notice").select("msg_id", "ts", "payload")}
    path, *_ = parallel_map(lambda t: _run(t[1], spark, "messages_ingest_stream", t[0], data_dir), tables.items())
    return spark.read.parquet(path).select("msg_id", "ts", "created_at", "text", "lang", "handle")


def tracked(feed: DataFrame, terms=TERMS) -> DataFrame:
    """One row per (message, tracked term it mentions), case ignored (hashtags included)."""
    m = messages(feed).withColumn("term", F.explode(F.array(*[F.lit(t) for t in terms])))
    return m.filter(F.lower(F.col("text")).contains(F.col("term"))).select("msg_id", "term", "ts", "text")


def message_stream_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live messages that mention a tracked term, one row per (msg_id, term)."""
    path = _run(tracked(read_feed(spark, data_dir)), spark, "message_stream_track", "tracked", data_dir)
    return spark.read.parquet(path).select("msg_id", "term", "ts", "text")


def _vote_model(spark, data_dir) -> PipelineModel:
    """Load the saved vote model; train and save it from the reviews first if absent."""
    from quarry.plans import reviews
    path = reviews.vote_model_path(spark, data_dir)
    if not is_written(spark, path):
        model, _ = reviews.fit_vote_model(spark, data_dir)
        model.write().overwrite().save(path)
    return PipelineModel.load(path)


def labelled_stream(spark, data_dir, min_confidence: float = 0.8) -> DataFrame:
    from quarry.plans import reviews
    model = _vote_model(spark, data_dir)
    msgs = tracked(read_feed(spark, data_dir)).select("msg_id", "ts", "text").dropDuplicates(["msg_id"])
    scored = reviews.score_votes(model, msgs.withColumn("tokens", clean_tokens("text")))
    return scored.filter(F.col("confidence") >= min_confidence).select("msg_id", "ts", "label", "confidence")


def message_stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracked messages with the saved vote model and append labels with at least
    four of five votes to the checkpointed label log."""
    path = _run(labelled_stream(spark, data_dir), spark, "message_stream_classify", "label_log", data_dir)
    return spark.read.parquet(path).select("msg_id", "ts", "label", "confidence")


def message_stream_trend(spark: SparkSession, data_dir: str, window: int = 200) -> DataFrame:
    """Per tracked term, the running sentiment over its latest 200 confident labels,
    one row for each label as it arrives: +1 positive, −1 negative, summed over the latest by time.

    The label log is read as a stream, so a later run scores only what was appended since.
    """
    message_stream_classify(spark, data_dir)
    terms = message_stream_track(spark, data_dir).select("msg_id", "term")
    log = output_path(spark, "message_stream_classify", "label_log", data_dir, growing=True)
    labels = spark.readStream.schema("msg_id long, ts timestamp, label string, confidence double").parquet(log)
    path = _run(running_scores(labels.join(terms, "msg_id"), window), spark, "message_stream_trend", "trend", data_dir)
    return spark.read.schema(OUTPUT).parquet(path)
