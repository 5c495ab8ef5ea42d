"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A whole conversation starts with a system turn or not, and then user and assistant take turns, ending with the
assistant. Four edits make any conversation whole: keep a turn, give it to the user or the assistant, delete it,
or insert an empty turn. Blank and repeated turns must go, and every truncated turn that stays has a price of its
own (``COSTS``). The cheapest edits are a shortest path through a lattice, whose nodes say how many turns are
done and what the last remaining turn was.

Paths are found by auction. Every node has a price, at first 0. From a node, a path is extended along its cheapest
arc (cost plus price of the arc's head) while that equals the node's own price; else the price is raised to it and
the path contracts by one node. A path that reaches a node of known distance has found the distance of all its
nodes. The layers are settled from the last turn to the first, so every path stays within two of them. An arc is
tight if its cost is just the difference of its ends' prices. All tight arcs lie on cheapest paths, so taking
the one with the least letter each time gives the edits that come first in the alphabet.

Turns are ordered by their number, nulls first, then by role and by the digest of their text. Null roles and texts
count as one blank. A conversation's edits are decided in one task from one byte a turn. Its texts are shuffled
once and stream past their edits, so no task holds a whole conversation's texts, however long it is.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Price of each edit: delete, insert, keep, new role; and of a truncated turn that stays.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
FAULTS = ("", "blank", "duplicate", "truncated")

#: White space, and the marks that end a sentence.
_BLANKS, _ENDS = " \t\n\v\f\r", ".!?"
#: What remains of a conversation so far: nothing, a system turn, or it ends with the user or the assistant.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WHOLE = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_INITIALS = ("", "s", "u", "a")

_EDITS = "conv_id long, place long, turn long, fault string, edit string, old_role string, role string, text string"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _arcs(kind: int | None) -> dict[int, list[tuple[int, str, tuple[int, int]]]]:
    """Arcs of a turn's layer (0), by state: cost, edit and head, in this layer or the next one (1).

    ``kind`` holds the turn's fault and the initial of its role; None stands for the end of the conversation.
    """
    arcs = {q: [(COSTS["I"], "I", (0, _NEXT[q, r])) for r in "ua" if (q, r) in _NEXT] for q in _STATES}
    if kind is None:
        for q in _WHOLE:
            arcs[q].append((0, "", (1, 0)))
        return arcs
    fault, initial = FAULTS[kind // 4], _INITIALS[kind % 4]
    stays = TRUNCATED_COST if fault == "truncated" else 0
    for q in _STATES:
        arcs[q].append((COSTS["D"], "D", (1, q)))
        if fault not in ("blank", "duplicate"):
            arcs[q] += [(COSTS["K"] + stays, "K", (1, _NEXT[q, initial]))] if (q, initial) in _NEXT else []
            arcs[q] += [(COSTS["R"] + stays, "R", (1, _NEXT[q, r])) for r in "ua" if (q, r) in _NEXT]
    return arcs


@cache
def _settle(kind: int | None, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices of a layer's states, and from each the first of the cheapest edits up to the next layer, with the state there.

    ``after`` has the settled prices of the next layer. Few cases differ, so each worker keeps them all.
    """
    arcs = _arcs(kind)
    prices = {(0, q): 0 for q in _STATES} | {(1, q): price for q, price in enumerate(after)}
    settled = {(1, q) for q in range(len(after))}
    for q in _STATES:
        path = [(0, q)]
        while path[-1] not in settled:
            node = path[-1]
            price, head = min((cost + prices[head], head) for cost, _, head in arcs[node[1]])
            if prices[node] == price:
                path.append(head)
            else:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
        settled.update(path)

    def trace(q: int) -> tuple[str, int]:
        edits, node = "", (0, q)
        while node[0] == 0:
            _, edit, node = min((edit, edit, head) for cost, edit, head in arcs[node[1]] if cost + prices[head] == prices[node])
            edits += edit
        return edits, node[1]

    return tuple(prices[0, q] for q in _STATES), tuple(trace(q) for q in _STATES)


def cheapest_edits(kinds: bytes) -> tuple[int, list[str]]:
    """Cost of the cheapest edits of a conversation without the price of its end, and the edits up to and including
    each turn; the last entry has the turns inserted at the end. ``kinds`` has a byte for each turn."""
    after, least, layers = (0,), 0, []
    for kind in (None, *reversed(kinds)):
        after, edits = _settle(kind, after)
        layers.append(edits)
        low = min(after)
        least, after = least + low, tuple(price - low for price in after)
    state, found = 0, []
    for edits in reversed(layers):
        made, state_after = edits[state]
        found.append(made)
        state = state_after
    return least + after[0], found


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each turn; turns come in order, those of a conversation one after another."""
    names = ["conv_id", "turn", "role", "digest", "fault", "edits"]

    def decided(waiting: list[pa.RecordBatch], kinds: bytearray) -> Iterator[pa.RecordBatch]:
        _, edits = cheapest_edits(bytes(kinds))
        edits[-2:] = ["".join(edits[-2:])]
        at = 0
        for rows in waiting:
            faults = [FAULTS[k // 4] for k in kinds[at:at + len(rows)]]
            yield pa.record_batch([*rows.columns[:4], pa.array(faults, pa.string()), pa.array(edits[at:at + len(rows)], pa.string())], names=names)
            at += len(rows)

    waiting, kinds, current = [], bytearray(), None
    for batch in batches:
        ids, start = batch.column(0).to_pylist(), 0
        for i in range(1, len(ids) + 1):
            if i < len(ids) and ids[i] == ids[start]:
                continue
            if kinds and ids[start] != current:
                yield from decided(waiting, kinds)
                waiting, kinds = [], bytearray()
            waiting.append(batch.slice(start, i - start))
            kinds += bytes(batch.column(4)[start:i].to_pylist())
            current, start = ids[start], i
    if kinds:
        yield from decided(waiting, kinds)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each edit. Equal turns follow each other, their edits before their texts."""
    current, place, state, edits = object(), 0, 0, deque()
    for batch in batches:
        rows = []
        for conv_id, turn, role, text, fault, made in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text", "fault", "edits")), strict=True):
            if conv_id != current:
                current, place, state = conv_id, 0, 0
            if made is not None:
                edits.append((fault, made))
                continue
            fault, made = edits.popleft()
            for edit in made:
                initial = role[:1] if edit == "K" else "u" if (state, "u") in _NEXT else "a"
                new = None if edit == "D" else role if edit == "K" else _ROLES[initial]
                own = edit != "I"
                rows.append((conv_id, place, turn if own else None, fault if own else None, edit, role if own else None,
                             new, None if edit == "D" else text if own else ""))
                state = state if edit == "D" else _NEXT[state, initial]
                place += 1
        yield _batch(rows, _EDITS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.record_batch([pa.array([r[i] for r in rows], types[kind]) for i, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role, text) whole, a row for each.

    Columns: conv_id, place (from 0, in order), turn, fault (blank, duplicate, truncated or empty), edit (Delete,
    Insert, Keep, Rerole, by initial), old_role, and role and text of the repaired turn, null where it is deleted.
    An inserted turn has no turn, fault or old_role. A conversation's rows stand together and in order.
    """
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))

    trimmed = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(trimmed == "", 1).when(~F.right(trimmed, F.lit(1)).isin(*_ENDS), 3).otherwise(0)
    initial = sum((F.when(F.col("role").startswith(r), i).otherwise(0) for i, r in enumerate(_INITIALS) if r), F.lit(0))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    narrow = (rows.select("conv_id", "turn", "role", "digest", fault.alias("_fault"), initial.alias("_initial"))
              .withColumn("_copy", F.row_number().over(copies)))
    kind = (F.when((F.col("_copy") > 1) & (F.col("_fault") != 1), 2).otherwise(F.col("_fault")) * 4 + F.col("_initial")).cast("int")
    order = ["conv_id", "turn", "role", "digest"]
    edits = (narrow.select(*order, kind.alias("kind"), "_copy").repartition("conv_id").sortWithinPartitions(*order, "_copy")
             .mapInArrow(_decide, "conv_id long, turn long, role string, digest binary, fault string, edits string"))
    both = (edits.withColumn("text", F.lit(None).cast("string")).withColumn("_second", F.lit(False))
            .unionByName(rows.withColumn("fault", F.lit(None).cast("string")).withColumn("edits", F.lit(None).cast("string")).withColumn("_second", F.lit(True))))
    return both.repartition("conv_id").sortWithinPartitions(*order, "_second").mapInArrow(_apply, _EDITS)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation, from its edits in order."""
    started = False
    for batch in batches:
        done = []
        for conv_id, _, turn, fault, edit, old_role, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not started or conv_id != current:
                if started:
                    done.append(_closed(current, turns, faults, illegal, cost, audit, repaired))
                started, current, turns, faults, illegal, cost, audit, before = True, conv_id, [], dict.fromkeys(FAULTS, 0), 0, 0, [], None
                repaired, gap = hashlib.sha256(), b""
            cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            audit.append(edit)
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None:  # turns come in order: the first, the last and how many differ
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if edit != "D":
                repaired.update(gap + f"{role}:{text}".encode())
                gap = b"\n"
        if done:
            yield _batch(done, _REPORT)
    if started:
        yield _batch([_closed(current, turns, faults, illegal, cost, audit, repaired)], _REPORT)


def _closed(conv_id, turns, faults, illegal, cost, audit, repaired) -> tuple:
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), repaired.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text of every distinct conv_id of ``conversations``.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring turns whose roles
    cannot follow each other. The digest is the SHA-256 of the repaired ``role:text`` lines. A conversation without
    a row in ``turns`` has zeros and an empty audit.
    """
    found = repair_turns(turns).mapInArrow(_report, _REPORT)
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}

    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit(empty.get(name, 0))).alias(name)

    return (ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_id").alias("conv_id"), *(filled(n) for n in found.columns[1:])))
