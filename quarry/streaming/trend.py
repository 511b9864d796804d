"""A running score per key over its latest labels, kept as streaming state.

The state of a key is as small as its window however long the stream runs: the
times, ids and signs of the latest labels, and how many there have been.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.session import ship_package

LABEL = np.dtype([("ts", "<i8"), ("id", "<i8"), ("sign", "i1")])
OUTPUT = "term string, msg_id bigint, ts timestamp, label string, position bigint, score bigint"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store: state that grows with a stream then stays out of executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def scores_after(held: np.ndarray, new: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The score after each of the ``new`` labels, which arrive in order of time, and the labels held then.

    A score is the sum of the ``window`` latest signs by time.  A label older
    than all of a full window changes nothing.
    """
    late = int(np.searchsorted(new["ts"], held["ts"][-1])) if len(held) else 0
    scores = np.empty(len(new), np.int64)
    for i in range(late):  # labels that come behind newer ones take their place among them
        held = np.sort(np.append(held, new[i]), order=["ts", "id"])[-window:]
        scores[i] = held["sign"].sum()
    every = np.concatenate([held, new[late:]])
    totals = np.concatenate([[0], np.cumsum(every["sign"], dtype=np.int64)])
    ends = np.arange(len(held) + 1, len(every) + 1)
    scores[late:] = totals[ends] - totals[np.maximum(ends - window, 0)]
    return scores, every[-window:]


class LatestLabels(StatefulProcessor):
    """Keeps the latest labels of each term and returns the score after every new one."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("latest", "seen bigint, labels binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["ts", "msg_id"], ignore_index=True)
        new = np.zeros(len(batch), LABEL)
        new["ts"] = batch.ts.to_numpy("datetime64[us]").astype(np.int64)
        new["id"], new["sign"] = batch.msg_id, batch.label.map({"pos": 1, "neg": -1}).fillna(0)
        seen, labels = self.state.get() if self.state.exists() else (0, b"")
        scores, held = scores_after(np.frombuffer(labels, LABEL), new, self.window)
        self.state.update((seen + len(new), held.tobytes()))
        yield pd.DataFrame({"term": key[0], "msg_id": batch.msg_id, "ts": batch.ts, "label": batch.label,
                            "position": seen + 1 + np.arange(len(new)), "score": scores})

    def close(self) -> None:
        pass


def running_scores(labels: DataFrame, window: int) -> DataFrame:
    """Score every label of a stream with ``term``, ``msg_id``, ``ts`` and ``label``.

    ``position`` counts the term's labels in order of arrival (those of one
    micro-batch by time), and ``score`` sums +1 for each positive and -1 for
    each negative among its ``window`` latest labels by time.
    """
    keep_state_on_disk(labels.sparkSession)
    ship_package(labels.sparkSession)
    return labels.select("term", "msg_id", "ts", "label").groupBy("term").transformWithStateInPandas(
        LatestLabels(window), outputStructType=OUTPUT, outputMode="Append", timeMode="None")
