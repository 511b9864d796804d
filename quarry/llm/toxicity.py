"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike if they share subsequences of three characters; the wider
the gaps, the less a subsequence counts.  So a known insult is recognised with
other endings, with characters put in between, or with some left out.  The
kernel is reduced to its values at a number of landmark words (Nystroem), where
a linear machine is trained on words, labelled by the texts that hold them.  Abuse
made only of ordinary words is not recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import id_and_text, slices
from quarry.session import checkpoint, ship_package

DECAY = 0.6
GAPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
BUCKETS = 1 << 20
#: Stands before every word, so that its beginning counts as a character.
EDGE = "\x02"
#: Characters worked on at once; a longer word is taken in pieces.
PIECE = 1 << 18
#: Longer words are no examples to learn from.
LONGEST_EXAMPLE = 1000


@dataclass
class ToxicityModel:
    """``weights``: of each hashed subsequence; ``bias``: of the machine;
    ``slope`` and ``shift``: turn a document's margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def hashed(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The bucket of each subsequence of three characters."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(
        0x165667B19E3779F9) ^ third * np.uint64(0x27D4EB2F165667C5)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hashed subsequence and weight, for all words; words have unit length."""
    text = (EDGE + EDGE.join(words.to_pylist())) if len(words) else ""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum(chars == ord(EDGE)) - 1
    owners, codes, weights = [], [], []
    for a, b in GAPS:
        n = len(chars) - a - b
        if n <= 0:
            continue
        inside = np.flatnonzero(word[:n] == word[a + b:])
        codes.append(hashed(chars[inside], chars[inside + a], chars[inside + a + b]))
        owners.append(word[inside])
        weights.append(np.full(len(inside), DECAY ** (a + b - 2)))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    owner, code, weight = map(np.concatenate, (owners, codes, weights))
    length = np.sqrt(np.bincount(owner, weight ** 2, len(words)))
    return owner, code, weight / length[owner]


def kernel(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """The kernel of every word with every landmark."""
    mark, mark_code, mark_weight = subsequences(landmarks)
    used, column = np.unique(mark_code, return_inverse=True)
    basis = np.zeros((len(used) + 1, len(landmarks)))
    np.add.at(basis, (column, mark), mark_weight)
    out = np.zeros((len(words), len(landmarks)))
    for first in range(0, len(words), 2000):
        part = words.slice(first, 2000)
        owner, code, weight = subsequences(part)
        at = np.searchsorted(used, code)
        at[at == len(used)] = 0
        known = used[at] == code
        dense = np.zeros((len(part), len(used) + 1))
        np.add.at(dense, (owner[known], at[known]), weight[known])
        out[first:first + len(part)] = dense @ basis
    return out


def train_machine(features: np.ndarray, labels: np.ndarray, strength: np.ndarray, penalty: float = 1e-6,
                  rounds: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated descent."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    strength = strength / strength.sum()
    step = 1 / (2 * np.linalg.norm(rows * np.sqrt(strength)[:, None], 2) ** 2 + penalty)
    weights = ahead = np.zeros(rows.shape[1])
    for i in range(rounds):
        short = np.maximum(0, 1 - labels * (rows @ ahead))
        moved = ahead - step * (penalty * ahead - 2 * rows.T @ (strength * labels * short))
        ahead, weights = moved + i / (i + 3) * (moved - weights), moved
    return weights[:-1], weights[-1]


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts, and where each text's begin."""
    text = pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    lists = pc.utf8_split_whitespace(text)
    words, edges = lists.flatten(), lists.offsets.to_numpy()
    real = pc.not_equal(words, "")  # a text without words still has one piece, an empty one
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real).dictionary_encode(), before[edges - edges[0]]


def long_word_margin(word: str, weights: np.ndarray, bias: float) -> float:
    """The margin of a word of any length, summed over pieces that overlap by a subsequence."""
    total = squares = 0.0
    text = EDGE + word
    for first in range(0, len(text), PIECE):
        chars = np.frombuffer(text[first:first + PIECE + 6].encode("utf-32-le"), np.uint32).astype(np.uint64)
        for a, b in GAPS:
            n = min(PIECE, len(chars) - a - b)
            if n > 0:
                share = DECAY ** (a + b - 2)
                total += share * weights[hashed(chars[:n], chars[a:a + n], chars[a + b:a + b + n])].sum()
                squares += share ** 2 * n
    return total / np.sqrt(squares) + bias


def word_margins(words: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The machine's margin of each word."""
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
    out = np.zeros(len(words))
    short = np.flatnonzero(sizes <= PIECE)
    task = np.cumsum(sizes[short]) // PIECE
    for places in np.split(short, np.flatnonzero(np.diff(task)) + 1):
        owner, code, weight = subsequences(words.take(pa.array(places)))
        out[places] = np.bincount(owner, weight * weights[code], len(places)) + bias
    for place in np.flatnonzero(sizes > PIECE):
        out[place] = long_word_margin(words[place].as_py(), weights, bias)
    return out


def text_margins(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The mean margin of each text's two most toxic words, or the margin of its only one."""
    words, edges = words_of(texts)
    margins = np.concatenate([word_margins(words.dictionary, model.weights, model.bias)[words.indices.to_numpy()],
                              np.full(2, -2.0)])
    out = np.full(len(texts), -2.0)
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            rest = max(0, b - a - 2)
            out[i] = np.partition(margins[a:b], rest)[rest:].mean()
    return out


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_id: str = "doc_id", label_col: str = "toxic", max_docs: int = 6000,
          landmarks: int = 400, max_toxic: int = 2000, max_clean: int = 6000) -> ToxicityModel:
    """Train on words of about ``max_docs`` labelled documents, taken by a hash of their ids.

    A sentence has its document's label.  Of a toxic text only some words are
    insults, so a word stands for the sentences that hold it: it is a toxic
    example if these are toxic more often than chance explains, a clean one if
    not.  Copies of a sentence must not add up, so a word counts once for each
    pair of neighbours.  The machine learns from the ``max_toxic`` most telling toxic
    words and from up to ``max_clean`` clean ones: two thirds of these are the most
    like an insult, the others the most frequent.  Documents without a label are
    ignored.
    """
    ship_package(docs.sparkSession)
    known = labels.where(labels[label_col].isNotNull()).select(
        labels[label_id].alias("label_id"), labels[label_col].cast("int").alias("toxic"))
    share = max_docs / max(1, known.count())
    draw = F.pmod(F.xxhash64("label_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(draw < share)
    texts = checkpoint(id_and_text(docs, id_col, text_col).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("toxic", "text"))
    sentences = texts.select("toxic", F.explode(F.split(F.lower("text"), r"(?<=[.!?])\s+|\n+")).alias("sentence"))
    words = sentences.select("toxic", F.filter(F.split("sentence", r"(?U)\s+"), lambda w: w != "").alias("words"))
    placed = words.select("toxic", F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.get("words", i - 1).alias("before"), F.get("words", i + 1).alias("after")))).alias("w"))
    seen = placed.distinct().groupBy(F.col("w.word").alias("word")).agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    seen = checkpoint(seen)
    bad, total = seen.agg(F.sum("bad"), F.sum("n")).first()
    if not bad or bad == total:
        return ToxicityModel(np.zeros(BUCKETS), -1.0, 0.0, 10.0 if bad else -10.0)
    expected = F.col("n") * (bad / total)
    examples = seen.where("n > 1").where(F.length("word") <= LONGEST_EXAMPLE).select(
        "word", "n", (F.col("bad") / F.col("n")).alias("rate"),
        ((F.col("bad") - expected) / F.sqrt(expected)).alias("excess")).orderBy("word").toArrow()
    weights, bias = fit_words(examples, landmarks, max_toxic, max_clean)
    model = ToxicityModel(weights, bias, 1.0, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(text_margins(batch.column(1), shared.value))],
                                  ["toxic", "margin"])

    margins = texts.mapInArrow(measure, "toxic int, margin double").toArrow().sort_by("margin")
    model.slope, model.shift = fit_probability(margins["margin"].to_numpy(), margins["toxic"].to_numpy())
    return model


def fit_words(examples: pa.Table, landmarks: int, max_toxic: int, max_clean: int) -> tuple[np.ndarray, float]:
    """Train on words with their toxic ``rate``, its ``excess`` over chance and their number ``n``.

    Returns the machine as a weight for each subsequence, which gives the same
    margins as the landmarks' kernel values.
    """
    words = examples["word"].combine_chunks().cast(pa.large_string())
    rate, excess, n = (examples[c].to_numpy() for c in ("rate", "excess", "n"))
    toxic = np.flatnonzero((excess > 5) & (rate > 0.5))
    clean = np.flatnonzero(excess < 2)
    if not len(toxic) or not len(clean):
        return np.zeros(BUCKETS), -1.0
    toxic = toxic[np.argsort(-excess[toxic], kind="stable")][:max_toxic]
    first = words.take(pa.array(toxic[:landmarks // 2]))
    # Of the clean words, those most like an insult teach most; frequent ones come along.
    close = np.concatenate([kernel(words.take(pa.array(clean[i:i + 20000])), first).max(axis=1)
                            for i in range(0, len(clean), 20000)])
    clean = clean[np.unique(np.concatenate([np.argsort(-close, kind="stable")[:max_clean * 2 // 3],
                                            np.argsort(-n[clean], kind="stable")[:max_clean // 3]]))]
    marks = pa.concat_arrays([first, words.take(pa.array(clean[::max(1, len(clean) // (landmarks // 2))]))])
    # Insults with a character put in between are insults too.
    split = pa.array([w[:len(w) // 2] + "-.*_"[len(w) % 4] + w[len(w) // 2:]
                      for w in words.take(pa.array(toxic)).to_pylist() if len(w) > 3], pa.large_string())
    used = np.concatenate([toxic, clean])
    values, vectors = np.linalg.eigh(kernel(marks, marks))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-4))
    labels = np.repeat([1.0, -1.0, 1.0], [len(toxic), len(clean), len(split)])
    weight = np.sqrt(np.concatenate([n[used], np.ones(len(split))]))
    strength = weight / np.where(labels > 0, weight[labels > 0].sum(), weight[labels < 0].sum())
    found, bias = train_machine(kernel(pa.concat_arrays([words.take(pa.array(used)), split]), marks) @ whiten, labels, strength)
    owner, code, share = subsequences(marks)
    return np.bincount(code, share * (whiten @ found)[owner], BUCKETS), float(bias)


def fit_probability(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve of the labels over the margins, by Newton's method."""
    rows, target = np.stack([margins, np.ones(len(margins))], axis=1), labels * 0.998 + 0.001
    found = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        found += np.clip(np.linalg.solve(bend, rows.T @ (target - p) - 1e-3 * found), -2, 2)
    return float(found[0]), float(found[1])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, of every row.

    Null and empty texts score like texts without any suspicious word.  Rows that
    repeat each get their score; texts of any length are scored whole.  Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=6 << 20):
            margin = text_margins(batch.column(1), shared.value)
            chance = 1 / (1 + np.exp(-np.clip(shared.value.slope * margin + shared.value.shift, -30, 30)))
            yield pa.record_batch([batch.column(0), pa.array(chance)], ["doc_id", "score"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
