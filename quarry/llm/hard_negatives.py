"""Mine hard negatives for contrastive training with a threshold algorithm.

A hard negative is a vector of another label that scores nearly as high with an
anchor as one of its positives.  Every block of candidates has one sorted list
per dimension.  For an anchor the lists are read from the top or the bottom, by
the sign of its own component, and what turns up is scored in full.  The
entries reached so far bound the score of everything not yet seen, so a search
ends once that threshold is too low to change any of its results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import stored
from quarry.session import ship_package

ROWS_PER_BLOCK = 1 << 16
LEAST_ROWS = 1 << 12
ANCHORS_PER_GROUP = 1 << 14
FIRST_DEPTH = 16
EXACT = float(1 << 53)


class SortedLists:
    """A block of integer vectors with one list per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` best allowed rows of each window: their places and scores.

        Window ``w`` takes scores from ``low[w]`` to ``high[w]``.  Higher scores
        come first, then smaller ids.
        """
        n = len(self.ids)
        used = np.flatnonzero(anchor)
        if not len(used):
            used = np.zeros(1, np.int64)
        down, up = used[anchor[used] >= 0], used[anchor[used] < 0]
        seen = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = [(rows, scores)] * len(low)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            until = min(n, depth + step)
            new = np.zeros(n, bool)
            new[self.rising[n - until:n - depth, down].ravel()] = True
            new[self.rising[depth:until, up].ravel()] = True
            new &= ~seen
            seen |= new
            depth, step = until, 2 * step
            fresh = np.flatnonzero(new & allowed)
            found = (self.vectors[fresh] @ anchor).astype(np.int64)
            threshold = int(self.values[n - depth, down] @ anchor[down] + self.values[depth - 1, up] @ anchor[up])
            finished = True
            for w, (held, held_scores) in enumerate(best):
                inside = (found >= low[w]) & (found <= high[w])
                rows = np.concatenate([held, fresh[inside]])
                scores = np.concatenate([held_scores, found[inside]])
                if len(rows) > k:
                    edge = np.partition(scores, len(scores) - k)[len(scores) - k]
                    near = scores >= edge
                    rows, scores = rows[near], scores[near]
                    first = np.lexsort([rows, -scores])[:k]
                    rows, scores = rows[first], scores[first]
                best[w] = (rows, scores)
                finished &= threshold < low[w] or len(rows) == k and threshold < scores.min()
            if finished:
                break
        return best


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and the vector as integers ``floor(scale * x)``, one row for each id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, are left out.  Of rows that share an id the least counts.
    """
    vector = F.col(vector_col).cast("array<double>")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("x"))
            .where("id is not null and label is not null and x is not null").where(F.forall("x", finite))
            .select("id", "label", F.transform("x", lambda x: F.floor(x * scale)).alias("x"))
            .groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long rows of integers; missing components are 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def search_blocks(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Search every block of ``vectors`` for every anchor: ``anchor``, ``place``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``x`` and its windows ``low`` and
    ``high``; ``place`` numbers them.  Candidates have the anchor's label, or
    another one.  Each pair of a group of anchors and a block of vectors is a
    task of bounded size, so neither side meets in one place.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    n, width, of_anchors = vectors.count(), vectors.agg(F.max(F.size("x"))).first()[0] or 0, anchors.count()
    blocks = max(-(-n // ROWS_PER_BLOCK), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)), 1)
    groups = max(-(-of_anchors // ANCHORS_PER_GROUP), 1)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asked.num_rows and block.num_rows:
            x, wanted = matrix(block.column("x"), width), matrix(asked.column("x"), width)
            if float(np.abs(x).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * width < EXACT:
                x, wanted = x.astype(np.float64), wanted.astype(np.float64)
            ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
            columns = [asked.column(c).to_pylist() for c in ("id", "label", "low", "high")]
            parts = ({label: labels == label for label in set(columns[1])} if same_label else {None: np.ones(len(ids), bool)})
            lists = {key: (SortedLists(ids[rows], x[rows]), labels[rows][np.argsort(ids[rows], kind="stable")])
                     for key, rows in parts.items() if rows.any()}
            for own, label, low, high, vector in zip(*columns, wanted):
                if held := lists.get(label if same_label else None):
                    part, of_part = held
                    allowed = part.ids != own if same_label else of_part != label
                    for place, (rows, scores) in enumerate(part.search(vector, allowed, np.array(low), np.array(high), k)):
                        out += zip([own] * len(rows), [place] * len(rows), part.ids[rows].tolist(), scores.tolist())
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["anchor", "place", "id", "score"])

    def spread(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<bigint>"))).select(
            "group", "block", *(F.col(c).alias(c) for c in frame.columns))

    asked = spread(anchors, "group", groups, "block", blocks)
    held = spread(vectors, "block", blocks, "group", groups)
    return asked.groupBy("group", "block").cogroup(held.groupBy("group", "block")).applyInArrow(
        search, "anchor bigint, place bigint, id bigint, score bigint")


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each window over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Find hard negatives for every positive of every anchor.

    ``is_anchor`` is a condition on the column ``id``.  Vectors are scored by
    the inner product of their components as integers, ``floor(scale * x)``;
    ties go to the smaller id.  An anchor's positives are the best ``positives``
    other rows of its label.  The negatives of a positive are the best
    ``negatives`` rows of other labels that score at most as high as it and at
    least ``least_percent`` percent of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ids and labels are integers.
    Rows with a null in any of the three columns, or a component that is null
    or not finite, take no part; of rows that share an id the least counts;
    shorter vectors end in zeros.  Scores must fit 64 bits.  An anchor without
    positives, or a positive without negatives, has no rows.
    """
    vectors = stored(whole_vectors(table, id_col, vector_col, label_col, scale), "vectors")
    anchors = vectors.where(is_anchor)
    lowest, highest = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    asked = anchors.withColumn("low", F.array(lowest)).withColumn("high", F.array(highest))
    near = stored(best_of(search_blocks(asked, vectors, True, positives), positives).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).cast("long").alias("place")), "positives")
    # A score s is in the window if least_percent * positive_score <= 100 * s; div rounds towards zero.
    bound = F.col("positive_score") * least_percent
    least = F.call_function("div", F.when(bound > 0, bound + 99).otherwise(bound), F.lit(100))
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("place", least.alias("low"), F.col("positive_score").alias("high")))).alias("w")).select(
        F.col("anchor_id").alias("id"), F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = best_of(search_blocks(anchors.join(windows, "id"), vectors, False, negatives), negatives)
    return found.withColumnRenamed("anchor", "anchor_id").join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
