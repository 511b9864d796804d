"""Repair the turn structure of logged conversations with the cheapest edits.

A chat model learns from conversations of the form: perhaps a system turn, then
user and assistant in turns.  Logs lose, repeat, cut and mislabel turns.  A
dynamic programme over the turns finds the edits that restore the form at the
least cost.  Its audits (one letter for each edit) are linked nodes that share
their beginnings.  Every node knows its ancestors at distances of powers of two
and a rolling hash, so two audits of equal cost are compared by searching for
their longest common prefix instead of being spelled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint, ship_package

# Where a conversation stands: 0 at its start, 1 after the system turn, 2 after a user turn, 3 after an answer.
STEPS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
EXPECTED = ["user", "user", "assistant", "user"]
TO_FINISH = ["", "II", "I", ""]
FAULTS = ["", "blank", "duplicate", "truncated"]
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
CUT_OFF = 3
LEGAL = {"su", "ua", "au"}
PRIME, BASE = (1 << 61) - 1, 1_000_003
SPACE = " \t\n\x0b\f\r"


class Audit:
    """The last edit of an audit, linked to all before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter=None, parent: Audit | None = None):
        self.letter, self.depth, self.hash, self.up = letter, 0, 0, []
        if parent is not None:
            self.depth = parent.depth + 1
            self.hash = (parent.hash * BASE + (ord(letter) if isinstance(letter, str) else letter) + 1) % PRIME
            node, k = parent, 0
            self.up.append(parent)
            while k < len(node.up):
                node, k = node.up[k], k + 1
                self.up.append(node)

    def at_depth(self, depth: int) -> Audit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> list:
        out, node = [], self
        while node.depth:
            out.append(node.letter)
            node = node.up[0]
        return out[::-1]


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` sorts before ``b``; a common prefix found by hashes is verified."""
    depth = min(a.depth, b.depth)
    x, y = a.at_depth(depth), b.at_depth(depth)
    if x.hash == y.hash:
        return a.letters() < b.letters()
    for k in reversed(range(depth.bit_length())):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    p, q = x.up[0], y.up[0]
    while p is not q and p.letter == q.letter:
        p, q = p.up[0], q.up[0]
    return x.letter < y.letter if p is q or p.depth == 0 else a.letters() < b.letters()


def offer(states: list, state: int, cost: int, letter, parent: Audit) -> bool:
    """Let an audit reach ``state`` if it is cheaper than the one there, or as cheap and sorts first."""
    held = states[state]
    if held and held[0] < cost:
        return False
    audit = Audit(letter, parent)
    if held and held[0] == cost and not comes_first(audit, held[1]):
        return False
    states[state] = (cost, audit)
    return True


def cheapest_edits(codes: str, entry: int) -> list:
    """For each state after the turns in ``codes``: the cost and audit of the best way there from ``entry``.

    Each turn has two characters: the initial of its role and the place of its
    fault in ``FAULTS``.  Missing turns are put in before a turn, never after
    the last, so no audit is the beginning of another one.
    """
    states: list = [None] * 4
    states[entry] = (0, Audit())
    for role, fault in zip(codes[::2], codes[1::2]):
        changed = [q for q in range(4) if states[q]]
        while changed:
            q = changed.pop()
            to = STEPS[q][EXPECTED[q][0]]
            if offer(states, to, states[q][0] + COST["I"], "I", states[q][1]):
                changed.append(to)
        after: list = [None] * 4
        for q in range(4):
            if states[q]:
                cost, audit = states[q]
                offer(after, q, cost + COST["D"], "D", audit)
                if fault in "03":
                    cost += CUT_OFF * (fault == "3")
                    if role in STEPS[q]:
                        offer(after, STEPS[q][role], cost, "K", audit)
                    offer(after, STEPS[q][EXPECTED[q][0]], cost + COST["R"], "R", audit)
        states = after
    return states


def best_end(states: list) -> int:
    """The state from which the whole conversation is complete at the least cost."""
    best: list = [None]
    for q, held in enumerate(states):
        if held:
            cost = held[0] + COST["I"] * len(TO_FINISH[q])
            if best[0] is None or cost < best[0][0] or cost == best[0][0] and comes_first(held[1], best[0][1]):
                best[0] = (cost, held[1], q)
    return best[0][2]


@lru_cache(maxsize=1 << 14)
def _short_audit(codes: str) -> str:
    states = cheapest_edits(codes, 0)
    end = best_end(states)
    return "".join(states[end][1].letters()) + TO_FINISH[end]


def audit_of(codes: str, entry: int | None = None, leave: int | None = None, closing: bool = True) -> str:
    """The edits of a conversation, or of the part of one that goes from state ``entry`` to ``leave``.

    Many conversations have the same few turns, so audits of short ones are remembered.
    """
    if entry is None:
        return _short_audit(codes) if len(codes) <= 64 else _short_audit.__wrapped__(codes)
    return "".join(cheapest_edits(codes, entry)[leave][1].letters()) + (TO_FINISH[leave] if closing else "")


def marked_turns(turns: DataFrame) -> DataFrame:
    """All turns in order, spread by range over partitions (``part``), with what tells their faults.

    A turn whose role and text occur in an earlier turn of its conversation is
    ``later``; one that only repeats within the same turn number is found next
    to its equal.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    rows = turns.where(turns.conv_id.isNotNull()).select(
        "conv_id", turns.turn.cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        F.when(end == "", 1).when(end.isin(".", "!", "?"), 0).otherwise(3).cast("int").alias("ending"))
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    repeats = (rows.groupBy("conv_id", "role", "digest").agg(F.min(number).alias("first"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    order = ["conv_id", "turn", "role", "head", "digest"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(rows.join(repeats, ["conv_id", "role", "digest"], "left")
                      .withColumn("later", F.coalesce(number > F.col("first"), F.lit(False))).drop("first")
                      .withColumn("head", F.left("text", F.lit(100)))
                      .repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("head")
                      .withColumn("part", F.spark_partition_id()))


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows so that no conversation is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("conv_id")
            start = pc.index(ids, ids[-1]).as_py()
            if held and (start or held[-1].column("conv_id")[-1] != ids[-1]):
                yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
                held = []
            elif start:
                yield pa.Table.from_batches([batch.slice(0, start)]).combine_chunks()
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def coded(table: pa.Table) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Where each conversation of ``table`` starts (and the end), and the initial and the fault of every turn."""
    def same(column: str) -> np.ndarray:
        values = table.column(column).combine_chunks()
        equal = pc.equal(values[1:], values[:-1])
        both_null = pc.and_(pc.is_null(values[1:]), pc.is_null(values[:-1]))
        return np.concatenate([[False], pc.if_else(both_null, True, pc.fill_null(equal, False)).to_numpy(
            zero_copy_only=False)])

    same_conversation = same("conv_id")
    starts = np.append(np.flatnonzero(~same_conversation), table.num_rows)
    repeated = same_conversation & same("turn") & same("role") & same("digest")
    ending, later = (table.column(c).to_numpy() for c in ("ending", "later"))
    faults = np.where(ending == 1, 1, np.where(later.astype(bool) | repeated, 2, ending))
    initials = pc.utf8_slice_codeunits(table.column("role"), 0, 1).to_pylist()
    return starts, [i or "-" for i in initials], faults


def joined_codes(initials: list[str], faults: np.ndarray) -> str:
    return "".join(f"{role}{fault}" for role, fault in zip(initials, faults.tolist()))


def routes(marked: DataFrame) -> DataFrame:
    """The best way through conversations that lie in several partitions: at most two rows for each partition.

    Every part of such a conversation first finds its cheapest edits between
    any two states on its own.  Costs and the order of their audits are enough
    to choose among them.  Returns ``conv_id``, ``part``, the states ``entry``
    and ``leave``, ``closing`` for the last part, and ``before``, the initial
    of the role ahead of the part.
    """
    kind = marked.schema["conv_id"].dataType.simpleString()
    edges = marked.groupBy("part").agg(F.min("conv_id").alias("a"), F.max("conv_id").alias("b"))
    spread = (edges.select("part", F.explode(F.array_distinct(F.array("a", "b"))).alias("conv_id"))
              .groupBy("conv_id").count().where("count > 1").select("conv_id"))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_conversations(batches):
            starts, initials, faults = coded(table)
            for a, b in zip(starts[:-1], starts[1:]):
                ways = [way for entry in range(4) for way in cheapest_edits(joined_codes(initials[a:b], faults[a:b]), entry)]
                audits = ["".join(way[1].letters()) if way else "" for way in ways]
                ranks = {audit: i for i, audit in enumerate(sorted(set(audits)))}
                yield pa.RecordBatch.from_pydict({
                    "conv_id": table.column("conv_id").slice(a, 1).combine_chunks(),
                    "part": table.column("part").slice(a, 1).combine_chunks(),
                    "costs": [[way[0] if way else -1 for way in ways]], "ranks": [[ranks[audit] for audit in audits]],
                    "ends": [[initials[a], initials[b - 1]]]})

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part").reset_index(drop=True)
        states, trail = [(0, Audit()), None, None, None], []
        for costs, ranks in zip(parts.costs, parts.ranks):
            after, came = [None] * 4, [0] * 4
            for entry in range(4):
                for leave in range(4):
                    cost = costs[4 * entry + leave]
                    if states[entry] and cost >= 0 and offer(after, leave, states[entry][0] + int(cost),
                                                             int(ranks[4 * entry + leave]), states[entry][1]):
                        came[leave] = entry
            states = after
            trail.append(came)
        leave = best_end(states)
        ways = []
        for came in reversed(trail):
            ways.append((came[leave], leave))
            leave = came[leave]
        out = parts[["conv_id", "part"]].copy()
        out["entry"], out["leave"] = zip(*reversed(ways))
        out["closing"] = out.index == len(out) - 1
        out["before"] = [None, *(ends[1] for ends in parts.ends[:-1])]
        return out

    pieces = marked.drop("text").join(F.broadcast(spread), "conv_id", "left_semi").select(
        "conv_id", "turn", "role", "digest", "ending", "later", "part").mapInArrow(
        summaries, f"conv_id {kind}, part int, costs array<bigint>, ranks array<bigint>, ends array<string>")
    return pieces.groupBy("conv_id").applyInPandas(
        choose, f"conv_id {kind}, part int, entry int, leave int, closing boolean, before string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of a log of turns; one row for each edit, in order of ``part`` and ``line``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  The result has ``conv_id``, ``part``, ``line``, ``edit``
    (keep, rerole, delete or insert), the ``role`` after it, ``text``, the
    original ``turn``, its ``fault`` (blank, duplicate, truncated or empty),
    ``illegal`` (1 if its role may not follow the one before it) and ``cost``.
    What is left without the deleted rows is the repaired conversation.

    Keeping a turn is free, another role costs 3, a missing turn (with empty
    text) 3 and deletion 4; a truncated turn that stays costs 3 more.  Blank
    and duplicate turns are always deleted.  Of equally cheap repairs, the one
    whose edits' initials sort first is taken.

    Turns are ordered by number, those without one first; equal numbers by
    role, by the first 100 characters of the text and by its digest.  Rows that
    repeat entirely are duplicates.  A null role or text is empty; an unknown
    role has to change or go.  Rows without ``conv_id`` belong to no
    conversation.  A conversation of any length is worked on in parts.
    """
    ship_package(turns.sparkSession)
    marked = marked_turns(turns)
    kind = marked.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_conversations(batches):
            starts, initials, faults = coded(table)
            ways = [table.column(c).to_pylist() for c in ("entry", "leave", "closing", "before")]
            rows, out = [], []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                entry, leave, closing, previous = (way[a] for way in ways)
                audit = audit_of(joined_codes(initials[a:b], faults[a:b]), entry, leave, closing)
                state, at = entry or 0, a
                for line, letter in enumerate(audit):
                    role, fault, illegal, cost = EXPECTED[state], 0, 0, COST[letter]
                    if letter == "I":
                        rows.append(None)
                    else:
                        rows.append(at)
                        fault, initial = int(faults[at]), initials[at]
                        illegal = int(previous is not None and previous + initial not in LEGAL)
                        cost += CUT_OFF * (fault == 3 and letter != "D")
                        role, previous, at = role if letter == "R" else None, initial, at + 1
                    if letter != "D":
                        state = STEPS[state][initial if letter == "K" else EXPECTED[state][0]]
                    out.append((a, line, EDITS[letter], role, FAULTS[fault], illegal, cost))
            first, line, edit, role, fault, illegal, cost = (pa.array(c) for c in zip(*out))
            own = table.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([
                table.column("conv_id").take(first).combine_chunks(), table.column("part").take(first).combine_chunks(),
                line, edit, pc.coalesce(role.cast(pa.string()), own.column("role").combine_chunks()),
                pc.fill_null(own.column("text").combine_chunks(), ""), own.column("turn").combine_chunks(),
                fault, illegal, cost], ["conv_id", "part", "line", "edit", "role", "text", "turn", "fault", "illegal", "cost"])

    return marked.join(F.broadcast(routes(marked)), ["conv_id", "part"], "left").mapInArrow(
        repair, f"conv_id {kind}, part int, line bigint, edit string, role string, text string, turn bigint, "
                "fault string, illegal bigint, cost bigint")


def repair_report(edits: DataFrame) -> DataFrame:
    """Sum up the edits of :func:`repair_conversations`, one row for each conversation.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and the
    last turn), the numbers of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns, the ``cost``, the ``audit`` (initials of all edits) and
    ``repaired_sha256`` of the repaired lines ``role:text``.  A task reads a
    conversation row by row and never holds its text.
    """
    counts = ["gaps", *FAULTS[1:], "illegal", "cost"]
    kind = edits.schema["conv_id"].dataType.simpleString()

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, done = None, []

        def close() -> None:
            if key is not None:
                tally["gaps"] = last - first + 1 - numbers if numbers else 0
                done.append((key, *(tally[c] for c in counts), "".join(audit), sha.hexdigest()))

        def batch_of(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
            types = [ids, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                   ["conv_id", *counts, "audit", "repaired_sha256"])

        ids = None
        for batch in batches:
            ids = batch.schema.field("conv_id").type
            columns = [batch.column(c).to_pylist() for c in
                       ("conv_id", "edit", "role", "text", "turn", "fault", "illegal", "cost")]
            for conv, edit, role, text, turn, fault, illegal, cost in zip(*columns):
                if conv != key:
                    close()
                    key, tally, audit, sha = conv, dict.fromkeys(counts, 0), [], hashlib.sha256()
                    first = last = None
                    numbers, lead = 0, ""
                audit.append(edit[0].upper())
                if fault:
                    tally[fault] += 1
                tally["illegal"] += illegal
                tally["cost"] += cost
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                if edit != "delete":
                    sha.update(f"{lead}{role}:{text}".encode())
                    lead = "\n"
            if done:
                yield batch_of(done, ids)
                done = []
        close()
        if done:
            yield batch_of(done, ids)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "line").mapInArrow(
        sum_up, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
