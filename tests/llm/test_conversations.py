"""Repair of conversations against a plain search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

from basketry.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"
BLANKS = " \t\n\v\f\r"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.strip(BLANKS)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def plain_repair(rows):
    """(cost, audit, repaired lines) by trying every edit after every beginning, keeping the best for each state."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    roles = {"u": "user", "a": "assistant"}

    def inserted(states):
        for _ in range(3):
            for state, (cost, audit, lines) in list(states.items()):
                for r in "ua":
                    if (state, r) in step:
                        new = cost + 3, audit + "I", [*lines, f"{roles[r]}:"]
                        states[step[state, r]] = min(states.get(step[state, r], new), new)
        return states

    states = inserted({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults_of(rows), strict=True):
        after = {}
        for state, (cost, audit, lines) in states.items():
            ways = [(state, (cost + 4, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                stays = cost + 3 * (fault == "truncated")
                if (state, role[:1]) in step:
                    ways.append((step[state, role[:1]], (stays, audit + "K", [*lines, f"{role}:{text}"])))
                ways += [(step[state, r], (stays + 3, audit + "R", [*lines, f"{roles[r]}:{text}"])) for r in "ua" if (state, r) in step]
            for to, way in ways:
                after[to] = min(after.get(to, way), way)
        states = inserted(after)
    return min(states[s] for s in ("", "a") if s in states)


def plain_report(rows):
    """The report's columns after conv_id for the rows (turn, role, text) of a conversation, in order."""
    if not rows:
        return 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()
    faults, turns = faults_of(rows), [t for t, _, _ in rows if t is not None]
    cost, audit, lines = plain_repair(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def in_order(rows):
    """Rows (turn, role, text) as the operator orders them, nulls as one blank."""
    filled = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    return sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(r[2].encode()).digest()))


def made_up_conversations():
    rng, found = random.Random(11), {}
    texts = ["Yes.", "No!", "And so", "", " \n", "Why?", "Ünd. ", "x", None]
    for conv_id in range(300):
        roles = rng.choices(["user", "assistant", "system", None, "tool", ""], [8, 8, 3, 1, 1, 1], k=rng.randint(1, 9))
        found[conv_id] = [(rng.choice([i, i, i, i + 1, None]), role, rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for i, role in enumerate(roles)]
    found[300] = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}" + "." * (i % 7 > 0)) for i in range(3000)]
    found[301] = [(i // 3, "user", "The same.") for i in range(2500)]
    found[302] = [(5, "system", "Long. " * 100_000)]
    return found


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    conversations = made_up_conversations()
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999, 999]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}
    assert len(found) == len(conversations) + 1 and found[999] == plain_report([])
    for conv_id, rows in conversations.items():
        assert found[conv_id] == plain_report(in_order(rows)), conv_id


def test_repaired_turns_and_further_columns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "Bye."), (None, 0, "assistant", "Alone.")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS edit", "1 AS digest", "2 AS place", "3 AS kind")
    found = sorted((r["conv_id"] is None, r["place"], r["edit"], f"{r['role']}:{r['text']}") for r in repair.repair_turns(turns).collect())
    _, audit, lines = plain_repair(in_order([r[1:] for r in rows[:3]]))
    assert [f[1:3] for f in found if not f[0]] == list(enumerate(audit))
    assert [f[3] for f in found if not f[0] and f[2] != "D"] == lines
    assert [f[1:] for f in found if f[0]] == [(0, "I", "user:"), (1, "K", "assistant:Alone.")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_turns(empty).count() == 0
    assert repair.repair_report(empty, empty.select("conv_id")).count() == 0
