import numpy as np
import pytest

from quarry.plans import reviews as V
from tests.oracle import assert_same, duck

CASES = [
    (V.review_tokens, V.REVIEW_TOKENS_SQL, ["review_id"]),
    (V.review_vocabulary, V.REVIEW_VOCABULARY_SQL, ["token"]),
    (V.review_presence_features, V.REVIEW_PRESENCE_FEATURES_SQL, ["review_id", "token"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf, sql), key)


def test_tokens_on_odd_rows(spark, odd):
    assert_same(V.review_tokens(spark, odd), duck(odd, V.REVIEW_TOKENS_SQL), ["review_id"])


def test_token_example(spark):
    from quarry.functions.text import clean_tokens
    df = spark.createDataFrame([("It's good, isn't it?",), ("",), ("  \t ",), ("Café ☺ déjà-vu",)], "text string")
    got = [r[0] for r in df.select(clean_tokens("text")).collect()]
    assert got[0] == ["it", "'s", "good", ",", "is", "n't", "it", "?"]
    assert got[1] == [] and got[2] == []
    assert got[3] == ["caf", "d", "j", "vu"]


def test_padded_sequences(spark, sf):
    got = V.review_padded_sequences(spark, sf).toPandas()
    vocab = duck(sf, "WITH " + V.VOCAB_SQL + " SELECT * FROM vocab").set_index("token").id
    tok = duck(sf, V.REVIEW_TOKENS_SQL).set_index("review_id")
    lengths = got.ids.map(len)
    assert lengths.nunique() == 1
    L = lengths.iloc[0]
    for row in got.sample(50, random_state=1).itertuples():
        toks = list(tok.loc[row.review_id, "tokens"])
        expect = [vocab[t] for t in toks] + [vocab["<PAD/>"]] * (L - len(toks))
        assert list(row.ids) == expect
        assert list(row.label_vec) == ([0, 1] if tok.loc[row.review_id, "label"] == "pos" else [1, 0])


def test_training_batches_small(spark, sf):
    got = V.review_training_batches(spark, sf, epochs=3).toPandas()
    exp = duck(sf, V.REVIEW_TRAINING_BATCHES_SQL.replace("range(1, 201)", "range(1, 4)"))
    assert len(got) == len(exp)
    m = got.merge(exp, on=["epoch", "review_id"], suffixes=("", "_e"))
    assert (m.position == m.position_e).all() and (m.batch == m.batch_e).all()


def test_naive_bayes_and_votes(spark, sf):
    nb = V.review_naive_bayes(spark, sf).toPandas()
    assert set(nb.model) == {"multinomial", "bernoulli"}
    labels = duck(sf, "SELECT review_id, label FROM reviews").set_index("review_id").label
    for _, g in nb.groupby("model"):
        acc = (g.predicted.to_numpy() == labels.loc[g.review_id].to_numpy()).mean()
        assert acc >= 0.7
    votes = V.sentiment_vote_model(spark, sf).toPandas()
    assert set(np.round(votes.confidence, 6)) <= {0.6, 0.8, 1.0}
    acc = (votes.label.to_numpy() == labels.loc[votes.review_id].to_numpy()).mean()
    assert acc >= 0.7


def test_sequence_features_brute_force(spark, sf):
    got = V.review_sequence_features(spark, sf).toPandas().set_index("review_id")
    tok = duck(sf, V.REVIEW_TOKENS_SQL).set_index("review_id")
    vocab = duck(sf, "WITH " + V.VOCAB_SQL + " SELECT * FROM vocab WHERE token <> '<PAD/>'")
    vocab = vocab.sort_values(["count", "token"], ascending=[False, True], key=None).reset_index(drop=True)
    order = {t: i + 1 for i, t in enumerate(vocab.sort_values("id").token)}
    emb, banks = V.conv_weights()
    assert len(got) == len(tok)
    for rid in list(tok.index[:20]):
        ids = [order.get(t, 0) if order.get(t, 0) <= 20000 else 0 for t in tok.loc[rid, "tokens"]]
        x = emb[np.array(ids, dtype=int)] if ids else np.zeros((0, emb.shape[1]))
        expect = []
        for w in sorted(banks):
            f = banks[w]
            if len(x) < w:
                expect += [0.0] * f.shape[2]
                continue
            conv = np.array([np.einsum("wd,wdf->f", x[i:i + w], f) for i in range(len(x) - w + 1)])
            expect += list(np.maximum(conv, 0).max(axis=0))
        assert np.allclose(got.loc[rid, "features"], expect)


def test_filtered_vocabulary(spark):
    # Made-up tokens and word classes for the test.
    toks = spark.createDataFrame([(["good", "plot", "good", "awful"],), (["plot", "awful", "good"],)], "tokens array<string>")
    lex = spark.createDataFrame([("good", "adjective"), ("awful", "adjective"), ("plot", "other")], "word string, word_class string")
    got = [tuple(r) for r in V.filtered_vocabulary(toks, lex, size=1).collect()]
    assert got == [("good", 3, 1)]


def test_adjective_vocabulary(spark, sf):
    got = V.review_adjective_vocabulary(spark, sf).toPandas()
    assert len(got) <= 5000 and got.token.is_unique
    assert (got.sort_values("rank")["count"].diff().fillna(0) <= 0).all()
    lexicon = duck(sf, "SELECT DISTINCT lower(word) AS w FROM word_classes WHERE tag LIKE 'JJ%'").w
    assert len(got) and set(got.token) <= set(lexicon)


def test_a_filter_on_confidence_does_not_vote_again(spark, capsys):
    """Reviews made up for the test: the models stand above the text and below the filter, not in it."""
    rows = spark.createDataFrame([(i, ["good" if i % 2 else "bad", "film"], float(i % 2)) for i in range(20)],
                                 "review_id long, tokens array<string>, label_num double")
    words = V.presence_vectoriser(rows)
    known = words.transform(rows)
    model = V.PipelineModel([words, *(V._voter(name).fit(known) for name in V.VOTERS)])
    sure = V.score_votes(model, rows.select("review_id", "tokens")).where("confidence >= 0.8")
    assert {(r.review_id % 2, r.label) for r in sure.collect()} == {(0, "neg"), (1, "pos")}
    capsys.readouterr()
    sure.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter " in line]
    assert filters and not any("UDF" in line for line in filters)
