"""The corpus operators against brute force, on small texts made up here."""

import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (components, conversations, exact_dedup, language_id, packing, phrase_index, sentence_spans,
                        sharding, simhash, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, kept string, span string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, n, stock="ab cde fgh ij klmn opq rst uv wxyz éa ñu".split()):
    return " ".join(rng.choice(stock) + rng.choice(["", "", "s", ". ", "!\n"]) for _ in range(n)).strip()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(20, 120)) for _ in range(25)]
    shared = prose(rng, 60)
    out = [*base, base[0].upper().replace("É", "é").replace("Ñ", "ñ"), base[1], base[1], base[2] + " more", None, "",
           "  \n", "?!", "\x00\x01", prose(rng, 9000), *(prose(rng, 15) + ". " + shared + ". " + t for t in base[3:8])]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("share", [0.02, 0.5])
def test_exact_duplicates(docs, texts, share):
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").translate(LOWER)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_dedup.exact_duplicates(docs, heavy_share=share).collect())) == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {max(g) for g in groups.values()}


def test_shards_are_even_and_stable(docs):
    shards = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(shards, 1009)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.fill_table(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.25 * len(table)
    placed = sharding.assign_shards(docs, shards, size=1009, name="span")
    assert placed.columns == ["doc_id", "text", "kept", "span"] and placed.count() == docs.count()
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 1000)


def test_conversations_drop_snapshots(spark):
    # Conversations made up for the test: 1 and 2 are snapshots of 3, 5 repeats 4, 6 differs in its first turn.
    talk = {1: "a", 2: "ab", 3: "abc", 4: "xy", 5: "xy", 6: "zbc", 7: "k" * 150}
    rows = [(c, i, "user", t) for c, turns in talk.items() for i, t in enumerate(turns)]
    rows += [rows[0], (8, None, None, None), (None, 0, "user", "lost")]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = conversations.format_conversations(log, turns_per_part=64).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.turns, r.copies) for r in got] == [
        (3, 0, 3, 1), (4, 0, 2, 2), (6, 0, 3, 1), (7, 0, 150, 1), (7, 1, 150, 1), (7, 2, 150, 1), (8, 0, 1, 1)]
    assert got[1].text == "<|user|>\nx\n<|end|>\n<|user|>\ny\n<|end|>\n"
    assert got[-1].text == "<|unknown|>\n\n<|end|>\n"


def linked(prints):
    root = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
    groups = defaultdict(set)
    for p, r in root.items():
        groups[r].add(p)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_near_pairs_link_the_same_groups(spark, crowded):
    rng, values = random.Random(1), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    pairs = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long"), crowded).collect()
    mask = (1 << 64) - 1
    assert all(((p.a ^ p.b) & mask).bit_count() <= 3 for p in pairs)
    found = {v: {v} for v in values}
    for p in pairs:
        joined = found[p.a & mask] | found[p.b & mask]
        for v in joined:
            found[v] = joined
    assert set(map(frozenset, found.values())) == linked(values)


def test_near_duplicates_and_components(docs, texts, spark):
    prints = {i: simhash.fingerprint(t) for i, t in texts}
    groups = {p: g for g in linked(set(prints.values())) for p in g}
    want = {(i, f"{p:016x}", min(j for j, q in prints.items() if q in groups[p])) for i, p in prints.items()}
    assert set(map(tuple, simhash.near_duplicates(docs).collect())) == want
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    roots = components.connected_components(chain).collect()
    assert len({r.root for r in roots if r.node <= 200}) == 1 and len({r.root for r in roots}) == 2


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[0][1].split()[5:25]).upper()), (2, texts[9][1]), (3, None), (4, "?"), (5, "abs cde"),
             (None, texts[4][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = {}
    for i, text in texts:
        own, hit, names = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k:k + 10]
                at = [j for j in range(len(own) - len(part) + 1) if own[j:j + len(part)] == part]
                hit.update(x for j in at for x in range(j, j + len(part)))
                names |= {str(item)} if at and item else set()
        want[i] = (len(own), len(hit), sorted(names))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = phrase_index.contamination(docs, table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_phrases_with_other_words_between(spark):
    docs = spark.createDataFrame([(1, "red big fox ran home"), (2, "fox red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox home")], "item_id long, text string")
    index = phrase_index.build_index(docs)
    assert phrase_index.search(index, items, length=3).count() == 0
    assert [tuple(r) for r in phrase_index.search(index, items, length=3, slop=1).collect()] == [(1, "1", 0, 5)]


@pytest.mark.parametrize("most", [None, 0, 300])
def test_repeated_strings(docs, texts, most, monkeypatch):
    """Also where some or all grams have too many strings for one task."""
    if most is not None:
        monkeypatch.setattr(suffix_dedup, "MOST_BYTES", most)
    seen, want = set(), {}
    for i, text in texts:
        raw = (text or "").encode()
        strings = [raw[j:j + 50] for j in range(len(raw) - 49)]
        gone = {x for j, s in enumerate(strings) if s in seen for x in range(j, j + 50)}
        want[i] = (len(raw), len(gone), sum(x - 1 not in gone for x in gone),
                   bytes(b for x, b in enumerate(raw) if x not in gone))
        seen |= set(strings)
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeated_sentences(spark):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) + ". "
    passage = line() + line() + line()
    rows = [(1, line() + passage + line()), (2, line() + passage + line()), (3, line() + line()), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got[2].text == rows[1][1].replace(passage, "") and got[2].removed_runs == 1
    assert all(got[i].text == t and got[i].removed_bytes == 0 for i, t in rows if i != 2)


def test_repeated_runs_of_short_sentences(spark):
    rows = [(1, "One here. Call now! Buy it. Last one."), (2, "Other text. CALL now!  Buy it. Last one. The end."),
            (3, "Call now! Buy it. Something else.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == {1: rows[0][1], 2: "Other text. The end.", 3: rows[2][1]}


def test_packing_round_trip(docs, texts):
    encode = lambda ts: (np.array([ord(c) for t in ts for c in t], np.uint32), np.array([len(t) for t in ts]))
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, lambda: encode, end_id=2, capacity=256).collect():
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        own = sorted(parts[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*map(ord, text or ""), 2] and own[0].doc_tokens == len(ids)
    for held in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)]).tolist()]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 256
    filled = sum(n for held in sequences.values() for _, n in held)
    assert filled > 0.93 * 256 * len(sequences)


def test_word_tokens_equal_whole_texts(texts):
    tokenizers = pytest.importorskip("tokenizers")
    from quarry.llm.word_tokens import load_encoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    rows = [t or "" for _, t in texts] + ["don't <|endoftext|> ΑΣ. İ 12345 x\r\ty", "É́a  ..., a.b"]
    ids, counts = load_encoder(path)(rows)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [
        whole.encode(t, add_special_tokens=False).ids for t in rows]


def test_language_filter_holds_out(spark):
    rng = random.Random(2)
    stock = {"aa": "ba be bi bo bu".split(), "bb": "ka ke ki ko ku".split(), "cc": "ña ñe ñi ño ñu".split()}
    rows = [(i, " ".join("".join(rng.choices(stock[k], k=3)) for _ in range(30)), k) for i in range(60) for k in [
        ["aa", "bb", "cc"][i % 3]]]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !?", None)], "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 30"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].language == k and got[i].score > 0.9 for i, _, k in rows)
    assert got[90].language == got[91].language == "und" and got[91].score == 0


def test_language_grams_end_with_their_text():
    texts = ["Re.", "", "De la", None, "x", "ñandú"]
    codes, edges = language_id.grams(pa.array(texts))
    for text, a, b in zip(texts, edges, edges[1:]):
        assert codes[a:b].tolist() == language_id.grams(pa.array([text], pa.string()))[0].tolist()


def test_toxicity_finds_changed_insults(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))
    stock = [word() for _ in range(300)]
    rows = []
    for i in range(300):  # the insults are invented
        words = rng.choices(stock, k=40)
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(40), rng.choice(["zwockel", "grimpfo"]) + rng.choice(["", "en", "s"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [
        (900, None, None), (901, "", None), (902, f"{stock[0]} zwock-el grim.pfo", None), (903, "zwockel", None),
        (904, "\t".join([*stock[:5], "zwockel", "grimpfo"]), None), (905, " \t\n", None)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.where("doc_id < 200").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] > 0.5) == bool(toxic) for i, _, toxic in rows)
    assert got[902] > 0.3 > max(got[900], got[901])
    assert min(got[903], got[904]) > 0.5 and got[905] == got[901]


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    results = [exact_dedup.exact_duplicates(empty), simhash.near_duplicates(empty), phrase_index.contamination(empty, items),
               suffix_dedup.remove_repeated_strings(empty), sentence_spans.remove_repeated_spans(empty),
               sharding.assign_shards(empty, ["a"], size=7), packing.pack(empty, lambda: None, 2),
               language_id.identify(empty, language_id.learn(empty.withColumn("lang", F.lit("x")))),
               toxicity.score(empty, toxicity.learn(empty, empty.withColumn("toxic", F.lit(1))))]
    assert all(r.count() == 0 for r in results)
    log = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.format_conversations(log).count() == 0


def test_subsequence_kernel_is_symmetric():
    words = pa.array(["abc", "a-b-c", "xyz", "abcabc"], pa.large_string())
    values = toxicity.kernel(words, words)
    assert np.allclose(values, values.T) and values[0, 1] > 0.2 > values[0, 2]


def test_packing_keeps_large_ids_beside_null(spark):
    rows = [(2 ** 60 + 1, "some words"), (2 ** 60 + 2, "some words"), (None, "other"), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    pieces = packing.pack_with_tokenizer(docs, "word_bpe_49k.json", capacity=64).collect()
    assert sorted(str(p.doc_id) for p in pieces) == sorted(str(i) for i, _ in rows)


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "A b"), (2, "x"), (2, "x"), (None, "x"), (None, "n"), (None, "n"), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = exact_dedup.drop_exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), (r.text or "").lower()) for r in left) == [("1", "a b"), ("2", "x"), ("3", ""), ("None", "n")]


def test_long_words_score_in_pieces(monkeypatch):
    """A word without white space gets the same margin in pieces as at once."""
    rng = np.random.default_rng(1)
    weights = rng.normal(size=toxicity.BUCKETS)
    words = pa.array(["".join(rng.choice(list("abcé😀"), size=n)) for n in (1, 2, 5, 99, 100, 101, 700)], pa.large_string())
    whole = toxicity.word_margins(words, weights, -0.5)
    monkeypatch.setattr(toxicity, "PIECE", 100)
    assert np.allclose(toxicity.word_margins(words, weights, -0.5), whole)
