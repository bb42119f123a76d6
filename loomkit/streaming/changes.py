"""Per-key histories in Spark's state store, and the changes that new rows make to a result.

Each operator keeps, for every key, what it needs to place a late row: sessions per
member and day, the mutations of a node, the creations and removals below a parent.  A
batch reads the state of its own keys and no earlier input.  What it emits are result rows
that are new or have changed, with a rising ``version``; they are appended by Spark's
exactly-once file sink, and ``newest_rows`` shows the last version of each.

Times are whole microseconds here, and the state of a key is one JSON text.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = "member string, day date, start_us bigint, last_us bigint, info_us bigint, info string, beats bigint, gone boolean"
VALUE_COLUMNS = "seq bigint, path string, ts_us bigint, op string, old_data string, new_data string"
CHILDREN_COLUMNS = "seq bigint, parent string, ts_us bigint, op string, children array<string>"

Update = Callable[[tuple, list, list[tuple]], list[tuple]]


def _changes(rows: DataFrame, keys: list[str], columns: str, update: Update) -> DataFrame:
    """Run ``update(key, history, new rows)`` for every key of a batch; it alters the history and returns changed rows."""
    names = [*(column.split()[0] for column in columns.split(", ")), "version"]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        version, history = json.loads(state.get[0]) if state.exists else (0, [])
        changed = update(key, history, [tuple(row.values()) for batch in batches for row in batch["row"]])
        state.update((json.dumps((version + 1, history)),))
        if changed:
            yield pd.DataFrame([(*row, version + 1) for row in changed], columns=names, dtype=object)

    # Most keys have few rows in a batch, and Spark makes a pandas series per key and column: one column is enough.
    packed = rows.select(*keys, F.struct(*[name for name in rows.columns if name not in keys]).alias("row"))
    grouped = packed.groupBy(*keys)
    return grouped.applyInPandasWithState(run, f"{columns}, version bigint", "history string", "append", "NoTimeout")


def newest_rows(changes: DataFrame, ids: list[str]) -> DataFrame:
    """The last version of every row of a table of changes."""
    rest = [c for c in changes.columns if c not in (*ids, "version")]
    last = changes.groupBy(*ids).agg(F.max_by(F.struct(*rest), "version").alias("_last"))
    return last.select(*ids, "_last.*")


def session_changes(beats: DataFrame, timeout_us: int) -> DataFrame:
    """Changed sessions per member and day; a late beat extends its session, opens one, or joins its two neighbours.

    ``beats`` has ``member, info, ts``.  Copies are dropped by Spark's own state of seen
    ``(member, ts)``, which has no time limit, so that no beat is too late.  Days keep
    the history of a busy member short; ``joined_sessions`` puts sessions over midnight together.
    """

    def update(key: tuple, sessions: list, rows: list[tuple]) -> list[tuple]:
        touched, gone = set(), set()
        for info, at in sorted(rows, key=lambda row: row[1]):
            place = bisect_right(sessions, at, key=lambda s: s[0])
            first = place - 1 if place and at - sessions[place - 1][1] <= timeout_us else place
            last = place + 1 if place < len(sessions) and sessions[place][0] - at <= timeout_us else place
            gone.update(s[0] for s in sessions[first:last])
            near = sessions[first:last] + [[at, at, None if info is None else at, info, 1]]
            informed = min([s[2:4] for s in near if s[2] is not None], default=[None, None], key=lambda s: s[0])
            joined = [min(s[0] for s in near), max(s[1] for s in near), *informed, sum(s[4] for s in near)]
            sessions[first:last] = [joined]
            touched.add(joined[0])
        current = {s[0]: s for s in sessions}
        return ([(*key, *current[start], False) for start in sorted(touched & current.keys())]
                + [(*key, start, None, None, None, None, True) for start in sorted(gone - current.keys())])

    distinct = beats.dropDuplicates(["member", "ts"])
    timed = distinct.select("member", F.to_date("ts").alias("day"), "info", F.unix_micros("ts").alias("ts_us"))
    return _changes(timed, ["member", "day"], SESSION_COLUMNS, update)


def value_changes(mutations: DataFrame) -> DataFrame:
    """A row for each set or delete with the data before and after; a late mutation changes its own row and the next one.

    ``mutations`` has ``path, ts, seq, op, data``; rows that share ``seq`` are copies.
    """

    def update(key: tuple, history: list, rows: list[tuple]) -> list[tuple]:
        touched = set()
        for at, seq, op, data in rows:
            place = bisect_left(history, [at, seq], key=lambda m: m[:2])
            if place == len(history) or history[place][:2] != [at, seq]:
                history.insert(place, [at, seq, op, data])
                touched.update(m[1] for m in history[place : place + 2])
        before = [None, *[m[3] for m in history]]
        return [(seq, *key, at, op, old, data if op == "set" else None)
                for (at, seq, op, data), old in zip(history, before) if seq in touched and op != "create"]

    return _changes(mutations.select("path", F.unix_micros("ts").alias("ts_us"), "seq", "op", "data"), ["path"], VALUE_COLUMNS, update)


def children_changes(mutations: DataFrame, parent) -> DataFrame:
    """A row for each creation or removal with the parent's children after it.

    A late event changes the lists from its own place up to the next event of the same child.
    """

    def update(key: tuple, history: list, rows: list[tuple]) -> list[tuple]:
        new = []
        for at, seq, op, name in rows:
            place = bisect_left(history, [at, seq], key=lambda e: e[:2])
            if place == len(history) or history[place][:2] != [at, seq]:
                history.insert(place, [at, seq, op, name])
                new.append(seq)
        new, stale, children, changed = set(new), set(), [], []
        for at, seq, op, name in history:
            place = bisect_left(children, name)
            there = children[place : place + 1] == [name]
            if op == "create" and not there:
                insort(children, name)
            elif op == "delete" and there:
                del children[place]
            stale.discard(name)
            if seq in new:
                stale.add(name)
            if stale or seq in new:
                changed.append((seq, *key, at, op, list(children)))
        return changed

    events = mutations.where(F.col("op").isin("create", "delete"))
    events = events.select(parent.alias("parent"), F.unix_micros("ts").alias("ts_us"), "seq", "op",
                           F.substring_index("path", "/", -1).alias("name"))
    return _changes(events, ["parent"], CHILDREN_COLUMNS, update)
