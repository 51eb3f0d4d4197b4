"""Repair of conversations whose turns do not alternate, at the least cost.

A sound conversation is empty, or an optional system turn followed by exchanges of a user and an assistant turn.
Turns can be kept, given another role, deleted or inserted, each at a cost. The cheapest repair is a lightest
derivation: an item says how many turns are dealt with and which turn came last, every edit deduces a further item
from it, and an agenda yields the items from the lightest on (Knuth's generalisation of Dijkstra's algorithm). Items
weigh their cost first and then the edits' initials, so that equally cheap repairs have a fixed order.

No conversation is handled in one piece. Turns are numbered by a distributed sort, and stretches of them are derived
from every possible last turn to every other. Another agenda then chains the stretches of each conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.operators.ranking import number_sorted
from cinelens.workspace import Staging

STRETCH = 500
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLANK_SPACE = " \t\n\v\f\r"

# The turn that came last: none (-), system (s), user (u) or assistant (a); and which may follow.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = "-a"

Moves = dict[str, list[tuple[str, int, str]]]  # last turn -> (new last turn, cost, edits)
INSERTIONS: Moves = {last: [(r, INSERT, "I") for r in nexts if r != "s"] for last, nexts in FOLLOWS.items()}
DERIVED = "array<struct<from: string, to: string, cost: long, edits: string>>"


def turn_moves(role: str, fault: str) -> Moves:
    """What can be done with a turn of this role (its initial) and fault: b(lank), d(uplicate), t(runcated) or none."""
    if fault in "bd":
        return {last: [(last, DELETE, "D")] for last in FOLLOWS}
    more = TRUNCATED if fault == "t" else 0
    return {last: [(last, DELETE, "D"), *((role, KEEP + more, "K") for r in nexts if r == role),
                   *((r, REROLE + more, "R") for r in nexts if r != "s")] for last, nexts in FOLLOWS.items()}


def lightest(steps: list[Moves], start: str, insertions: Moves, goals: str = "") -> dict[str, tuple[int, str]]:
    """Lightest way through all ``steps`` from ``start`` to each last turn; with ``goals``, to the lightest of them only."""
    agenda, settled, ends = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, edits, at, last = heappop(agenda)
        if (at, last) in settled:
            continue
        settled.add((at, last))
        if at == len(steps):
            ends[last] = (cost, edits)
            if last in goals:
                return {last: ends[last]}
        else:
            for to, more, letters in steps[at].get(last, ()):
                if (at + 1, to) not in settled:
                    heappush(agenda, (cost + more, edits + letters, at + 1, to))
        for to, more, letters in insertions.get(last, ()):
            if (at, to) not in settled:
                heappush(agenda, (cost + more, edits + letters, at, to))
    return ends


def illegal_neighbours(roles: str) -> int:
    return sum(b not in FOLLOWS.get(a, "") for a, b in zip(roles, roles[1:]))


def edit_steps(edits: str) -> dict[str, np.ndarray]:
    """For each turn of the repaired conversation: the turn it comes from (0: inserted) and its edit and role by place.

    The last turn is the assistant's and roles alternate before it, so only kept turns need their old role.
    """
    letters = np.frombuffer(edits.encode(), "S1")
    old = np.where(letters == b"I", 0, np.cumsum(letters != b"I"))
    stays = letters != b"D"
    left = np.arange(stays.sum())[::-1]
    return {"old": old[stays], "edit": letters[stays].astype(str), "role": np.where(left % 2 == 0, "assistant", "user")}


def repaired_conversations(turns: DataFrame, stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """The state of each conversation and its cheapest repair, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. They are taken in the order of turn, nulls first, then role and text.
    A turn's first fault counts: blank, duplicate (its role and text were there before) or truncated (not ended by
    a full stop, exclamation or question mark). Returns

    - conv_id, gaps (missing numbers between the first and last turn), blank, duplicate, truncated, illegal (neighbours
      whose roles cannot follow each other), cost, and audit: the edits' initials, K(eep), R(erole), D(elete), I(nsert);
    - conv_id, place (from 1), edit, role and text of each turn that is left or inserted (with an empty text).

    Null roles and texts are taken as empty ones, and roles by their initials. Rows without a conv_id take no part, other
    columns are left out, and an empty table gives two empty ones.
    """
    stage = Staging(turns.sparkSession, "conversations")
    given = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    numbered = number_sorted(given, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "old")
    end = F.right(F.rtrim(F.col("text"), F.lit(BLANK_SPACE)), F.lit(1))
    placed = numbered.withColumn("end", end)
    # First occurrences are joined by place, so a text repeated very often is no hot key.
    first = placed.where("end != ''").groupBy("conv_id", "role", "text").agg(F.min("old").alias("old")).select("conv_id", "old", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    judged = stage.write(placed.join(first, ["conv_id", "old"], "left").select("conv_id", "old", "turn", "role", "text", fault.alias("fault")))

    @F.arrow_udf(DERIVED)
    def derive(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"from": pa.string(), "to": pa.string(), "cost": pa.int64(), "edits": pa.string()}))
        for parts, roles, faults in batches:
            yield pa.array([[{"from": start, "to": to, "cost": cost, "edits": edits} for start in ("-" if part == 0 else FOLLOWS)
                             for to, (cost, edits) in lightest([turn_moves(r, f) for r, f in zip(role, fault)], start, INSERTIONS).items()]
                            for part, role, fault in zip(parts.to_pylist(), roles.to_pylist(), faults.to_pylist())], kind)

    @F.arrow_udf("cost long, audit string, illegal long")
    def chain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for parts in batch.to_pylist():
                steps = [{last: [(d["to"], d["cost"], d["edits"]) for d in part["derived"] if d["from"] == last] for last in FOLLOWS} for part in parts]
                (cost, edits), = lightest(steps, "-", {}, SOUND_ENDS).values()
                out.append({"cost": cost, "audit": edits, "illegal": illegal_neighbours("".join(p["roles"] for p in parts))})
            yield pa.array(out, pa.struct({"cost": pa.int64(), "audit": pa.string(), "illegal": pa.int64()}))

    initial = F.left("role", F.lit(1))
    symbols = F.sort_array(F.collect_list(F.struct("old", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"), "fault")))
    stretches = judged.groupBy("conv_id", F.expr(f"(old - 1) div {stretch}").alias("part")).agg(symbols.alias("s")) \
        .select("conv_id", "part", F.array_join("s.role", "").alias("roles"), F.array_join("s.fault", "").alias("faults"))
    derived = stretches.select("conv_id", "part", "roles", derive("part", "roles", "faults").alias("derived"))
    settled = stage.write(derived.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "roles", "derived"))).alias("parts"))
                          .select("conv_id", chain("parts").alias("r")).select("conv_id", "r.*"))

    def having(letter: str, name: str):
        return F.count_if(F.col("fault") == letter).alias(name)

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    states = judged.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), having("b", "blank"),
                                           having("d", "duplicate"), having("t", "truncated"))

    @F.arrow_udf("array<struct<old: int, edit: string, role: string>>")
    def trace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for audits in batches:
            parts = [edit_steps(a) for a in audits.to_pylist()]
            flat = {k: np.concatenate([p[k] for p in parts]) if parts else [] for k in ("old", "edit", "role")}
            kinds = {"old": pa.int32(), "edit": pa.string(), "role": pa.string()}
            ends = np.cumsum([0, *(len(p["old"]) for p in parts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(flat[k], t) for k, t in kinds.items()], fields=[pa.field(k, t) for k, t in kinds.items()]))

    steps = settled.select("conv_id", F.posexplode(trace("audit"))).select("conv_id", (F.col("pos") + 1).alias("place"), "col.*")
    old = judged.select("conv_id", "old", F.col("role").alias("old_role"), "text")
    repaired = steps.join(old, ["conv_id", "old"], "left").select(
        "conv_id", "place", "edit", F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.col("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return states.join(settled, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired


def repair_digest(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its state and cheapest repair, and a digest of the repaired ``role:text`` lines."""
    states, repaired = repaired_conversations(turns)
    lines = F.sort_array(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line"))))
    texts = repaired.groupBy("conv_id").agg(F.array_join(lines["line"], "\n").alias("text"))
    return states.join(texts, "conv_id", "left") \
        .withColumn("repaired_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).drop("text")
