"""Conversation repair against a search of all states in the order of their costs."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from loomkit.llm.conversations import cheapest_edits, repair_reports, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, fault string"


def plain_repair(turns: str) -> tuple[int, str]:
    """Paths by cost and then by letters, the first that ends well."""
    paths, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(paths)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(paths, (cost + 2, edits + "I", at, due))
        if at < len(turns):
            heapq.heappush(paths, (cost + 3, edits + "D", at + 1, last))
            role, cut_off = turns[at].lower(), turns[at].isupper()
            if role != "x":
                heapq.heappush(paths, (cost + 2 + cut_off, edits + "R", at + 1, due))
                if role == due or role == "s" and not last:
                    heapq.heappush(paths, (cost + cut_off, edits + "K", at + 1, role))


def test_first_path_is_the_cheapest_and_least():
    rng = random.Random(3)
    for length in [*range(12)] * 60 + [15, 16, 17, 33, 70, 200]:
        turns = "".join(rng.choice("suuuaaaUAoOSx") for _ in range(length))
        assert cheapest_edits(turns) == plain_repair(turns), turns


@pytest.mark.parametrize("turns", ["ua" * 5000, "x" * 3000, "u" * 2000, "sauxA" * 1000])
def test_long_conversations(turns):
    assert cheapest_edits(turns) == plain_repair(turns)


def plain_report(rows: list[tuple]) -> tuple:
    """Faults, edits and repaired text of one conversation's rows ``turn, role, text``."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    codes, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for *_, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[0] if role[:1] in ("s", "u", "a") else "o"
        codes += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, edits = plain_repair(codes)
    repaired, left = [], iter(rows)
    for edit in edits:
        *_, role, text = next(left) if edit != "I" else (None, "")
        if edit != "D":
            due = "assistant" if repaired and repaired[-1][0] == "u" else "user"
            repaired.append(f"{role if edit == 'K' else due}:{text}")
    numbers = {t for known, t, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *faults.values(), illegal, cost, edits, sha256("\n".join(repaired).encode()).hexdigest(), repaired)


def test_reports_and_repaired_turns(spark):
    # Invented turns with every kind of damage; ids beyond the exact range of doubles stand beside a NULL.
    rng, rows = random.Random(8), []
    texts = ["Yes.", "Who?", "no", " \t\n", "", None, "Done! ", "é.", "half a", "x" * 70_000 + "."]
    for conv_id in [None, 2**53 + 1, 2**53 + 2, *range(60)]:
        for _ in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv_id, rng.choice([None, *range(8)]), role, rng.choice(texts), "other", None))
    rows += [(99, i, ("user", "assistant")[i % 2], f"{i}.", None, None) for i in range(3000)] + rows[:5]
    rng.shuffle(rows)
    groups = defaultdict(list)
    for conv_id, *turn, _, _ in rows:
        groups[conv_id].append(turn)
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns).collect()}
    want = {conv_id: plain_report(group) for conv_id, group in groups.items()}
    assert found == {conv_id: report[:-1] for conv_id, report in want.items()}

    kept, edits = defaultdict(list), defaultdict(str)
    for r in repaired_turns(turns).orderBy("conv_id", "place").collect():
        edits[r.conv_id] += r.edit
        if r.edit != "D":
            kept[r.conv_id].append(f"{r.role}:{r.text}")
    assert all(kept[conv_id] == report[-1] and edits[conv_id] == report[6] for conv_id, report in want.items())


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
