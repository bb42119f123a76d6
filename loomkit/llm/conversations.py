"""Repairing the structure of chat conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant in
turn, or nothing at all.  An edit keeps a turn, gives it another role, deletes it,
or inserts an empty one.  The cheapest edits come from iterative-deepening A*: a
depth-first search in the ASCII order of the edits' letters, whose cost bound grows
until a path is accepted, so that the first one is the cheapest and of those the
ASCII-least.  States that failed with a budget are remembered.  Long conversations
are searched in sections, for every role state at both ends of a section.

One shuffle brings each conversation together, sorted by Spark on disk.  A task then
reads every conversation twice: its turns' roles and faults, one byte a turn, from
which the edits follow, and after them its texts, which pass through one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last is for a kept turn whose text is cut off
SECTION = 16  # turns that are searched at once
SPACE = " \t\n\x0b\f\r"

# How far the repaired conversation has got, and the role that comes next.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM} | {(state, _NAMES[to][0]): to for state, to in _NEXT.items()}
_SOUND = {"su", "ua", "au"}


def _least_cost(turn: str) -> int:
    """What a turn costs at least: ``x`` must go, upper case is cut off, other letters are the role's."""
    if turn == "x":
        return DELETE
    return min(DELETE, RETYPE * (turn.lower() not in "sua") + CUT_OFF * turn.isupper())


@lru_cache(maxsize=200_000)
def _section_edits(turns: str, start: int, ends: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """The cheapest edits that lead from ``start`` to one of ``ends``; only the last section ends with insertions."""
    ahead = [*accumulate(map(_least_cost, reversed(turns)), initial=0)][::-1]
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if budget < ahead[at] or failed.get((at, state), -1) >= budget:
            return None
        if at == len(turns) and state in ends:
            return ""
        moves = []
        if at < len(turns):
            moves.append(("D", DELETE, at + 1, state))
        if at < len(turns) or last:
            moves.append(("I", INSERT, at, _NEXT[state]))
        if at < len(turns) and turns[at] != "x":
            cut_off = CUT_OFF * turns[at].isupper()
            if (state, turns[at].lower()) in _KEPT:
                moves.append(("K", cut_off, at + 1, _KEPT[state, turns[at].lower()]))
            moves.append(("R", RETYPE + cut_off, at + 1, _NEXT[state]))
        for letter, cost, then, to in moves:
            if (rest := search(then, to, budget - cost)) is not None:
                return letter + rest
        failed[at, state] = budget
        return None

    for bound in range(ahead[0], DELETE * len(turns) + 3 * INSERT + 1):
        if (found := search(0, start, bound)) is not None:
            return bound, found
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (keep K, new role R, delete D, insert I) of the best repair.

    ``turns`` has a letter a turn: ``s``, ``u`` or ``a`` for its role, ``o`` for any
    other, in upper case where the text is cut off, ``x`` where it must go.
    """
    sections = [turns[i : i + SECTION] for i in range(0, len(turns), SECTION)] or [""]
    ended = (START, ASSISTANT)
    states = (START,) if len(sections) == 1 else tuple(_NEXT)
    after = {s: found for s in states if (found := _section_edits(sections[-1], s, ended, True))}
    best = [{s: (cost, edits, None) for s, (cost, edits) in after.items()}]
    for section in reversed(sections[:-1]):
        step = {}
        for start in _NEXT:
            # Edits of a section end with a turn's letter, so those of different ends differ within it.
            found = [(edits[0] + rest[0], edits[1], end) for end, rest in best[-1].items()
                     if (edits := _section_edits(section, start, (end,), False))]
            if found:
                step[start] = min(found)
        best.append(step)
    cost, state, letters = best[-1][START][0], START, []
    for step in reversed(best):
        _, edits, state = step[state]
        letters.append(edits)
    return cost, "".join(letters)


def _code(role: str, fault: str) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


def _examine(rows: Iterable[tuple]) -> dict:
    """Faults and edits of one conversation from its turns' ``turn, role, fault``."""
    codes, known, counts, illegal, before = bytearray(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, None
    first = last = None
    distinct = 0
    for _, _, turn, role, fault, _ in rows:
        codes += _code(role, fault).encode()
        if fault:
            counts[fault] += 1
        illegal += before is not None and before + role[:1] not in _SOUND
        before = role[:1]
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    cost, audit = cheapest_edits(codes.decode())
    gaps = 0 if first is None else last - first + 1 - distinct
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit}


def _repaired(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str | None, str | None]]:
    """``edit, role, text`` of each turn in order; a deleted turn has neither role nor text."""
    state = START
    for edit in audit:
        *_, role, _, text = (None,) * 6 if edit == "I" else next(rows)
        if edit == "D":
            yield edit, None, None
            continue
        state = _KEPT[state, role[0]] if edit == "K" else _NEXT[state]
        yield edit, role if edit == "K" else _NAMES[state], text or ""


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for (conv_id, with_text), group in groupby(rows, key=itemgetter(0, 1)):
        if with_text:
            yield conv_id, found, _repaired(found["audit"], group)
        else:
            found = _examine(group)


def _written(rows: Iterator[dict], schema: pa.Schema, most_rows: int = 2000, most_chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "") + len(row.get("audit") or "")
        if len(held) == most_rows or chars > most_chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, found, turns in _conversations(batches):
        digest, between = sha256(), b""
        for edit, role, text in turns:
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        yield {"conv_id": conv_id, **found, "repaired_sha256": digest.hexdigest()}


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, _, turns in _conversations(batches):
        for place, (edit, role, text) in enumerate(turns):
            yield {"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text}


def _per_conversation(turns: DataFrame, rows: Callable, columns: dict[str, str]) -> DataFrame:
    """Run ``rows`` over all conversations; each arrives whole, first without its texts and then with them."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    shown = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(shown == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    placed = turns.select("conv_id", F.col("turn").cast("bigint"), role, text).withColumn("place", F.row_number().over(order))
    twice = placed.withColumn("fault", fault).withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    twice = twice.sortWithinPartitions("conv_id", "with_text", "place")
    given = twice.select("conv_id", "with_text", "turn", "role", "fault", F.when(F.col("with_text"), F.col("text")).alias("text"))
    columns = {"conv_id": dict(given.dtypes)["conv_id"]} | columns
    schema = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string()}[kind]) for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _written(rows(batches), schema)

    return given.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired text.

    ``turns`` has ``conv_id`` (bigint or string), ``turn``, ``role`` and ``text``; other
    columns are not read.  Turns stand by number, NULL first, ties by role and text.  A
    NULL role or text counts as one blank, a NULL ``conv_id`` is a conversation of its own.
    Each turn has at most one fault: ``blank``, ``duplicate`` (role and text stood earlier)
    or ``truncated`` (no closing mark).  ``gaps`` counts missing numbers, ``illegal`` pairs of
    neighbours whose roles may not follow each other, and ``audit`` has a letter an edit.
    A role that is none of the three can't be kept.  An empty table gives no rows.
    """
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "bigint")
    return _per_conversation(turns, _reports, counts | {"audit": "string", "repaired_sha256": "string"})


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, edit, role, text``, deleted turns with NULL role and text.

    Takes the same rows as ``repair_reports``.
    """
    return _per_conversation(turns, _turns, {"place": "bigint", "edit": "string", "role": "string", "text": "string"})
