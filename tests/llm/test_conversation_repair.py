"""Conversation repair against an exhaustive search and a plain dynamic programme over strings."""

import hashlib
import random
import re
from itertools import product

from quarry.llm import conversation_repair as repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def every_repair(codes):
    """(cost, audit) of every way to edit up to a few turns, with at most two insertions in one place."""
    turns = list(zip(codes[::2], codes[1::2]))
    inserts = ["", "u", "a", "ua", "au"]
    for edits in product(*[["D"] if f in "12" else ["D", "K", "u", "a"] for _, f in turns]):
        cost = sum(4 if e == "D" else 3 * (e != "K") + 3 * (f == "3") for e, (_, f) in zip(edits, turns))
        kept = ["" if e == "D" else r if e == "K" else e for e, (r, _) in zip(edits, turns)]
        names = ["R" if e in "ua" else e for e in edits]
        for added in product(inserts, repeat=len(turns) + 1):
            if re.fullmatch("(s?(ua)+)?", "".join(a + k for a, k in zip(added, [*kept, ""]))):
                yield (cost + 3 * sum(map(len, added)),
                       "".join("I" * len(a) + n for a, n in zip(added, [*names, ""])))


def test_audit_is_the_least_of_all():
    rng = random.Random(6)
    for n in [1, 2, 3, 3, 3, 3] * 20:
        codes = "".join(rng.choice("suua-") + rng.choice("000123") for _ in range(n))
        want = min(every_repair(codes))
        states = repair.cheapest_edits(codes, 0)
        end = repair.best_end(states)
        assert (states[end][0] + 3 * len(repair.TO_FINISH[end]), repair.audit_of(codes)) == want, codes


def test_hash_collisions_are_verified(monkeypatch):
    codes = "".join(random.Random(1).choices(["u0", "a0", "s0", "a1", "u3"], k=400))
    want = repair.audit_of(codes)
    monkeypatch.setattr(repair, "PRIME", 7)
    assert repair.audit_of(codes) == want


def plain(codes):
    """The same programme with whole strings in place of linked nodes."""
    states = {0: (0, "")}

    def put(into, q, value):
        into[q] = min(into.get(q, value), value)

    for role, fault in zip(codes[::2], codes[1::2]):
        for _ in range(3):
            for q, (c, s) in list(states.items()):
                put(states, repair.STEPS[q][repair.EXPECTED[q][0]], (c + 3, s + "I"))
        after = {}
        for q, (c, s) in states.items():
            put(after, q, (c + 4, s + "D"))
            if fault in "03":
                c += 3 * (fault == "3")
                put(after, repair.STEPS[q][repair.EXPECTED[q][0]], (c + 3, s + "R"))
                if role in repair.STEPS[q]:
                    put(after, repair.STEPS[q][role], (c, s + "K"))
        states = after
    return min((c + 3 * len(repair.TO_FINISH[q]), s + repair.TO_FINISH[q]) for q, (c, s) in states.items())


def expected(rows):
    """The report on one conversation, from its rows in order."""
    seen, codes, tally = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(repair.SPACE)
        fault = 1 if not bare else 2 if (role, text) in seen else 0 if bare[-1] in ".!?" else 3
        seen.add((role, text))
        codes += (role[:1] or "-") + str(fault)
        if fault:
            tally[repair.FAULTS[fault]] += 1
    cost, audit = plain(codes)
    lines, state, left = [], 0, iter(rows)
    for letter in audit:
        role, text = repair.EXPECTED[state], ""
        if letter != "I":
            _, own, text = next(left)
            role = own if letter == "K" else role
        if letter != "D":
            lines.append(f"{role}:{text}")
            state = repair.STEPS[state][role[0]]
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **tally,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_report_equals_plain_programme(spark):
    """Chat turns made up for the test; conversation 7 is so long that it lies in many partitions."""
    rng = random.Random(8)
    log = []
    for conv in range(60):
        for turn in range(3000 if conv == 7 else rng.randint(1, 9)):
            number = None if rng.random() < 0.05 else turn + 2 * (turn > 4)
            text = rng.choice(["", " \n", f"fine {turn}.", f"fine {turn}. ", f"cut {turn}", "again!", "é?", None])
            log.append((conv, number, rng.choice([*ROLES.values(), "user", "assistant", "tool", None]), text))
    log += rng.choices(log, k=80)
    rng.shuffle(log)
    frame = spark.createDataFrame([(*row, "x", 1) for row in log + [(None, 1, "user", "lost.")]],
                                  "conv_id long, turn int, role string, text string, edit string, part int").repartition(5)
    edits = repair.repair_conversations(frame)
    assert edits.where("conv_id = 7").select("part").distinct().count() > 2
    got = {r.conv_id: r.asDict() for r in repair.repair_report(edits).collect()}
    assert len(got) == 60
    for conv in got:
        rows = [(t, r or "", x or "") for c, t, r, x in log if c == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:100], hashlib.md5(r[2].encode()).digest()))
        assert {k: v for k, v in got[conv].items() if k != "conv_id"} == expected(rows), conv


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair.repair_report(repair.repair_conversations(none)).collect() == []
