"""Review text: tokens, vocabularies, padded id sequences, presence features,
training batches, naive Bayes and the five-voter sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_key
from quarry.functions.text import clean_tokens
from quarry.operators.frames import calculated_once
from quarry.operators.parallel import parallel_map
from quarry.operators.ranking import global_row_number, group_row_number
from quarry.session import output_path
from quarry.sources import read_table

PAD = "<PAD/>"


def tokenised(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull())
    return r.select("review_id", "label", clean_tokens("text").alias("tokens"))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word and punctuation tokens of each review with text."""
    return tokenised(spark, data_dir)


def _token_counts(tok: DataFrame) -> DataFrame:
    return tok.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(tok: DataFrame) -> DataFrame:
    """Token ids by descending count over right-padded reviews (padding counted), ties by token."""
    counts = _token_counts(tok)
    lens = tok.agg(F.max(F.size("tokens")).alias("L"), F.count(F.lit(1)).alias("n"),
                   F.sum(F.size("tokens")).alias("s"))
    pad = lens.select(F.lit(PAD).alias("token"), (F.col("L") * F.col("n") - F.col("s")).alias("count")) \
        .filter(F.col("count") > 0)
    allc = counts.unionByName(pad).groupBy("token").agg(F.sum("count").alias("count"))
    ranked = global_row_number(allc, [F.col("count").desc(), F.col("token")], "__r")
    return ranked.select("token", "count", (F.col("__r") - 1).cast("int").alias("id"))


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids by descending corpus frequency, padding included."""
    return vocabulary(tokenised(spark, data_dir))


def _tok_sql_expr():
    # Same cleaning as ``clean_tokens``, in DuckDB.
    s = "regexp_replace(text, '[^A-Za-z0-9(),!?''`]', ' ', 'g')"
    for t in ["'s", "'ve", "n't", "'re", "'d", "'ll"]:
        q = t.replace("'", "''")
        s = f"replace({s}, '{q}', ' {q}')"
    for p in [",", "!", "(", ")", "?"]:
        s = f"replace({s}, '{p}', ' {p} ')"
    s = f"lower(trim(regexp_replace({s}, '\\s+', ' ', 'g')))"
    return f"CASE WHEN {s} = '' THEN []::VARCHAR[] ELSE string_split({s}, ' ') END"


TOKENS_SQL = f"""tok AS (SELECT review_id, label, {_tok_sql_expr()} AS tokens FROM reviews WHERE text IS NOT NULL)"""

REVIEW_TOKENS_SQL = "WITH " + TOKENS_SQL + "\nSELECT * FROM tok"

VOCAB_SQL = TOKENS_SQL + """,
counts AS (SELECT token, count(*) AS count FROM (SELECT unnest(tokens) AS token FROM tok) GROUP BY token),
pad AS (SELECT '<PAD/>' AS token, max(len(tokens)) * count(*) - sum(len(tokens)) AS count FROM tok),
allc AS (SELECT token, sum(count) AS count FROM (SELECT * FROM counts UNION ALL SELECT * FROM pad WHERE count > 0) GROUP BY token),
vocab AS (SELECT token, CAST(count AS BIGINT) AS count,
                 CAST(row_number() OVER (ORDER BY count DESC, encode(token)) - 1 AS INTEGER) AS id FROM allc)"""

REVIEW_VOCABULARY_SQL = "WITH " + VOCAB_SQL + "\nSELECT * FROM vocab"


def review_padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review as token ids right-padded to the longest review, with a one-hot label."""
    tok = tokenised(spark, data_dir).cache()
    vocab = vocabulary(tok).cache()
    longest = tok.agg(F.max(F.size("tokens")).alias("L")).first()["L"] or 0
    pad_id = vocab.filter(F.col("token") == PAD).select("id").first()
    pad_id = pad_id["id"] if pad_id else -1
    pos = tok.select("review_id", F.posexplode("tokens").alias("pos", "token"))
    ids = pos.join(vocab.select("token", "id"), "token").groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("__s"))
    seq = tok.select("review_id", "label").join(ids, "review_id", "left").select(
        "review_id", "label", F.coalesce(F.transform("__s", lambda s: s["id"]), F.array().cast("array<int>")).alias("__ids"))
    padded = F.concat(F.col("__ids"), F.array_repeat(F.lit(pad_id), F.lit(longest) - F.size("__ids")))
    label_vec = F.when(F.col("label") == "pos", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1), F.lit(0)))
    return seq.select("review_id", padded.cast("array<int>").alias("ids"), label_vec.alias("label_vec"))


def top_tokens(tok: DataFrame, size: int = 5000) -> DataFrame:
    """The ``size`` most frequent tokens (no padding), ties by token."""
    return _token_counts(tok).orderBy(F.col("count").desc(), F.col("token")).limit(size).select("token")


def presence(tok: DataFrame, vocab: DataFrame) -> DataFrame:
    pairs = tok.select("review_id", F.explode("tokens").alias("token")).distinct()
    return pairs.join(vocab, "token", "left_semi").select("review_id", "token")


def review_presence_features(spark: SparkSession, data_dir: str, size: int = 5000) -> DataFrame:
    """(review_id, token) for each of the 5000 most frequent tokens present in a review."""
    tok = tokenised(spark, data_dir).cache()
    return presence(tok, top_tokens(tok, size))


REVIEW_PRESENCE_FEATURES_SQL = "WITH " + TOKENS_SQL + """,
counts AS (SELECT token, count(*) AS count FROM (SELECT unnest(tokens) AS token FROM tok) GROUP BY token),
top AS (SELECT token FROM counts ORDER BY count DESC, encode(token) LIMIT 5000)
SELECT DISTINCT review_id, token FROM (SELECT review_id, unnest(tokens) AS token FROM tok) WHERE token IN (SELECT token FROM top)"""


def review_training_batches(spark: SparkSession, data_dir: str, epochs: int = 200, size: int = 64) -> DataFrame:
    """Per epoch, reviews in a fresh MD5 order, numbered into mini-batches of 64."""
    r = read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull()).select("review_id")
    # The bytes of a hash order like its hex digits and take half the room.
    e = r.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))).withColumn(
        "__h", F.unhex(md5_key(F.col("epoch"), ":", F.col("review_id"))))
    ranked = group_row_number(e, ["epoch"], ["__h", "review_id"], "position")
    return ranked.select(F.col("epoch").cast("int").alias("epoch"), "review_id",
                         (F.floor((F.col("position") - 1) / size) + 1).cast("int").alias("batch"),
                         F.col("position").cast("long").alias("position"))


REVIEW_TRAINING_BATCHES_SQL = """
WITH r AS (SELECT review_id FROM reviews WHERE text IS NOT NULL),
e AS (SELECT CAST(epoch AS INTEGER) AS epoch, review_id FROM r, range(1, 201) t(epoch)),
p AS (SELECT epoch, review_id, row_number() OVER (PARTITION BY epoch ORDER BY md5(epoch || ':' || review_id)) AS position FROM e)
SELECT epoch, review_id, CAST(floor((position - 1) / 64) + 1 AS INTEGER) AS batch, CAST(position AS BIGINT) AS position FROM p"""


# ---------------------------------------------------------------- classifiers

def split_reviews(spark, data_dir, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Reviews with text as tokens; those first in MD5 order are the test."""
    r = read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull()).select(
        "review_id", "label", "text", md5_key(f"{seed}:", F.col("review_id")).alias("__h"))
    ranked = global_row_number(r, ["__h", "review_id"], "__r", total_name="__n")
    # Tokens only now: ordering reads its rows more than once.
    return ranked.select("review_id", "label", clean_tokens("text").alias("tokens"), "__h", "__r", "__n").withColumn("is_test", F.col("__r") <= F.floor(F.col("__n") * test_share + 0.5)) \
        .withColumn("label_num", F.when(F.col("label") == "pos", 1.0).otherwise(0.0)) \
        .drop("__h", "__r", "__n")


def presence_vectoriser(train: DataFrame, size: int = 5000) -> CountVectorizerModel:
    """Binary presence of the training vocabulary's most frequent tokens."""
    words = [r.token for r in top_tokens(train, size).collect()]
    return CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="features", binary=True)


def review_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial and Bernoulli naive Bayes on token presence, scored on held-out reviews."""
    data = split_reviews(spark, data_dir).cache()
    train = data.filter(~F.col("is_test"))
    vec = presence_vectoriser(train)
    tv = vec.transform(data).cache()
    out = None
    for kind in ("multinomial", "bernoulli"):
        model = NaiveBayes(modelType=kind, smoothing=1.0, labelCol="label_num").fit(tv.filter(~F.col("is_test")))
        scored = model.transform(tv.filter(F.col("is_test"))).select(
            F.lit(kind).alias("model"), "review_id",
            F.when(F.col("prediction") == 1.0, "pos").otherwise("neg").alias("predicted"),
            vector_to_array("probability")[1].alias("probability_pos"))
        out = scored if out is None else out.unionByName(scored)
    return out


REVIEWS_PER_TASK = 100_000
VOTERS = ["multinomial_nb", "bernoulli_nb", "half_smoothed_nb", "logistic", "linear_svm"]


def _voter(name: str):
    if name == "multinomial_nb":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, labelCol="label_num", predictionCol=name,
                          probabilityCol=f"{name}_p", rawPredictionCol=f"{name}_r")
    if name == "bernoulli_nb":
        return NaiveBayes(modelType="bernoulli", smoothing=1.0, labelCol="label_num", predictionCol=name,
                          probabilityCol=f"{name}_p", rawPredictionCol=f"{name}_r")
    if name == "half_smoothed_nb":
        return NaiveBayes(modelType="bernoulli", smoothing=0.5, labelCol="label_num", predictionCol=name,
                          probabilityCol=f"{name}_p", rawPredictionCol=f"{name}_r")
    if name == "logistic":
        return LogisticRegression(labelCol="label_num", regParam=0.01, maxIter=50, predictionCol=name,
                                  probabilityCol=f"{name}_p", rawPredictionCol=f"{name}_r")
    return LinearSVC(labelCol="label_num", regParam=0.01, maxIter=30, predictionCol=name,
                     rawPredictionCol=f"{name}_r")


def vote(votes: list[str]) -> tuple:
    """Majority label and the winning share of votes (ties go to the smaller label)."""
    arr = F.array(*[F.col(v) for v in votes])
    pos = F.size(F.filter(arr, lambda x: x == 1.0))
    neg = F.lit(len(votes)) - pos
    label = F.when(pos > neg, "pos").otherwise("neg")
    return label, F.greatest(pos, neg) / F.lit(float(len(votes)))


def fit_vote_model(spark, data_dir) -> tuple[PipelineModel, DataFrame]:
    """Fit the vectoriser and five voters on training reviews; all are one pipeline.

    No voter reads what another one says, so all learn at once from the same features.
    They read them many times, so these lie in few parts: a pass over many small ones is mostly waiting.
    """
    data = split_reviews(spark, data_dir).cache()
    train = data.filter(~F.col("is_test"))
    vec = presence_vectoriser(train)
    parts = max(spark.sparkContext.defaultParallelism, train.count() // REVIEWS_PER_TASK)
    known = vec.transform(train).select("features", "label_num").coalesce(parts).cache()
    known.count()
    voters = parallel_map(lambda name: _voter(name).fit(known), VOTERS)
    known.unpersist()
    return PipelineModel([vec, *voters]), data


def score_votes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the voters' ``label`` and ``confidence``."""
    label, conf = vote(VOTERS)
    kept = [c for c in df.columns if c not in ("label", "confidence")]
    return calculated_once(model.transform(df).select(*kept, label.alias("label"), conf.alias("confidence")))


def vote_model_path(spark, data_dir: str) -> str:
    return output_path(spark, "sentiment_vote_model", "model", data_dir)


def sentiment_vote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five polarity classifiers combined by majority vote, scored on held-out reviews;
    the vocabulary and the five models are saved as one pipeline and reloaded."""
    model, data = fit_vote_model(spark, data_dir)
    path = vote_model_path(spark, data_dir)
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    test = data.filter(F.col("is_test")).drop("label")
    return score_votes(reloaded, test).select("review_id", "label", "confidence")


# ---------------------------------------------------------------- convolutional features

class IdVectors:
    """A fixed vector for every token id, computed from the id; id 0 (padding) is all zero.

    Stands in for a trained embedding table, without a limit on the vocabulary.
    """

    def __init__(self, rng, dim: int):
        self.shape = (None, dim)
        self.turn, self.shift = rng.uniform(1, 1000, dim), rng.uniform(0, 6, dim)

    def __getitem__(self, ids):
        import numpy as np
        return 0.7 * np.sin(np.asarray(ids)[..., None] * self.turn + self.shift) * (np.asarray(ids) > 0)[..., None]


def conv_weights(dim: int = 16, filters: int = 8, widths=(3, 4, 5), seed: int = 7):
    """Seeded token vectors and filter banks, standing in for weights supplied by a trained network."""
    import numpy as np
    rng = np.random.default_rng(seed)
    return IdVectors(rng, dim), {w: rng.normal(0, 1.0 / np.sqrt(w * dim), (w, dim, filters)) for w in widths}


def sequence_features(seqs: DataFrame, emb, banks) -> DataFrame:
    """Embed each id sequence, convolve with each filter width, ReLU, max over
    positions, and concatenate; one Arrow batch of reviews at a time."""
    import numpy as np
    import pandas as pd

    widths = sorted(banks)
    n_out = sum(banks[w].shape[2] for w in widths)
    bc = seqs.sparkSession.sparkContext.broadcast((emb, banks))

    def run(batches):
        e, b = bc.value
        for pdf in batches:
            feats = []
            for ids in pdf["ids"]:
                x = e[np.asarray(ids, dtype=np.int64)] if len(ids) else np.zeros((0, e.shape[1]))
                row = []
                for w in widths:
                    f = b[w]
                    if len(x) < w:
                        row.append(np.zeros(f.shape[2]))
                        continue
                    windows = np.stack([x[i:len(x) - w + 1 + i] for i in range(w)], axis=1)
                    conv = np.einsum("pwd,wdf->pf", windows, f)
                    row.append(np.maximum(conv, 0).max(axis=0))
                feats.append(np.concatenate(row).tolist() if row else [0.0] * n_out)
            yield pd.DataFrame({"review_id": pdf["review_id"], "features": feats})

    from quarry.session import ship_package
    ship_package(seqs.sparkSession)
    return seqs.select("review_id", "ids").mapInPandas(run, "review_id long, features array<double>")


def review_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolutional features (widths 3, 4, 5; ReLU; max over positions) of each review's
    token ids, over the whole vocabulary."""
    tok = tokenised(spark, data_dir).cache()
    vocab = vocabulary(tok).filter(F.col("token") != PAD)
    ranked = global_row_number(vocab.select("token", "count"), [F.col("count").desc(), "token"], "__id")
    pos = tok.select("review_id", F.posexplode("tokens").alias("pos", "token"))
    ids = pos.join(ranked.select("token", "__id"), "token", "left").groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("__id", F.lit(0)).alias("id")))).alias("__s"))
    seqs = tok.select("review_id").join(ids, "review_id", "left").select(
        "review_id", F.coalesce(F.transform("__s", lambda s: s["id"]), F.array().cast("array<long>")).alias("ids"))
    emb, banks = conv_weights()
    return sequence_features(seqs, emb, banks)


# ---------------------------------------------------------------- adjective vocabulary

def adjectives(lexicon: DataFrame) -> DataFrame:
    """(word, word_class) of the words that the lexicon lists as adjectives in any degree."""
    return lexicon.filter(F.col("tag").isin("JJ", "JJR", "JJS")).select(
        F.lower("word").alias("word"), F.lit("adjective").alias("word_class")).distinct()


def filtered_vocabulary(tokens: DataFrame, lexicon: DataFrame, word_class: str = "adjective",
                        size: int = 5000) -> DataFrame:
    """The ``size`` most frequent lower-cased tokens of one word class, ties by token."""
    words = lexicon.filter(F.col("word_class") == word_class).select(F.col("word").alias("token"))
    counts = tokens.select(F.explode("tokens").alias("token")).join(words, "token", "left_semi") \
        .groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), "token").limit(size)
    w = Window.orderBy(F.col("count").desc(), "token")
    # The window runs over at most ``size`` rows.
    return top.select("token", "count", F.row_number().over(w).cast("int").alias("rank"))


def review_adjective_vocabulary(spark: SparkSession, data_dir: str, size: int = 5000) -> DataFrame:
    """The 5000 most frequent lower-cased adjectives of the labelled reviews."""
    tok = tokenised(spark, data_dir).filter(F.col("label").isNotNull()).cache()
    return filtered_vocabulary(tok, adjectives(read_table(spark, data_dir, "word_classes")), "adjective", size)
