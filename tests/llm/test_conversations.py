"""Conversation repair against a search through all repairs, on turns made up for these tests."""

import random
import re
from collections import defaultdict

from cinelens.llm.conversations import repair_digest, repaired_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, place int, cost string"


def faults(turns):
    """Fault of each (role, text)."""
    seen, out = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, roles) of the cheapest repair, from all sequences of edits, built up place by place.

    Every prefix is kept with its roles; only prefixes that no continuation can mend are left out.
    """
    found = {"": (0, "")}

    def insert(table):
        for _ in range(2):
            for roles, (cost, audit) in list(table.items()):
                for r in "ua":
                    offer(table, roles + r, (cost + 3, audit + "I"))

    def offer(table, roles, value):
        if re.fullmatch(r"s?(ua)*u?", roles) and (roles not in table or value < table[roles]):
            table[roles] = value

    insert(found)
    for (role, _), fault in zip(turns, faults(turns)):
        new = {}
        for roles, (cost, audit) in found.items():
            offer(new, roles, (cost + 4, audit + "D"))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                offer(new, roles + (role[:1] or "?"), (cost + more, audit + "K"))
                for r in "ua":
                    offer(new, roles + r, (cost + more + 3, audit + "R"))
        insert(new)
        found = new
    return min((*v, roles) for roles, v in found.items() if SOUND.match(roles))


def made_up_conversations(n, most):
    rng = random.Random(n)
    rows = []
    for conv in range(n):
        for turn in range(rng.randrange(1, most)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut off", "", " \n", None, f"Answer {turn}.", f"Part {turn}"])
            rows.append((conv, rng.choice([turn, turn, turn + 2, None]), role, text, 0, ""))
    return rows


def expected_states(rows):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv, turns in convs.items():
        turns.sort()
        numbers = [t[1] for t in turns if t[0]]
        named = [t[2:] for t in turns]
        kinds, roles = faults(named), [r[:1] for r, _ in named]
        cost, audit, final = cheapest(named)
        old, left = iter(named), []
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(old)
            if letter != "D":
                new = {"u": "user", "a": "assistant"}.get(final[len(left)], role)
                left.append((letter, role if letter == "K" else new, text))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        yield (conv, gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit), left


def check(spark, rows, stretch):
    states, repaired = repaired_conversations(spark.createDataFrame(rows, SCHEMA), stretch)
    expected = list(expected_states(rows))
    assert sorted(map(tuple, states.collect())) == sorted(e for e, _ in expected)
    turns = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        assert r.place == len(turns[r.conv_id]) + 1
        turns[r.conv_id].append((r.edit, r.role, r.text))
    assert turns == {e[0]: left for e, left in expected if left}


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up_conversations(300, 9), 500)


def test_long_conversations_are_chained_from_stretches(spark):
    check(spark, made_up_conversations(25, 40), 4)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, 0, "user", "Hi.", 0, "")] * 3 + [(None, 0, "user", "Hi.", 0, "")]
    row = repair_digest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[:8] for r in row] == [(1, 0, 0, 2, 0, 2, 11, "KDDI")]
    assert repair_digest(spark.createDataFrame([], SCHEMA)).count() == 0
