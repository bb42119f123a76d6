"""Circles of friends and influence, against a plain search and a linear solver."""

from __future__ import annotations

import os

import numpy as np
import pytest

from loomkit.plans import friends


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    edges = {(r.src, r.dst) for r in friends.friend_edges_table(spark, folder).collect()}
    return folder, edges, sorted({u for e in edges for u in e})


def test_groups_are_what_mutual_friendships_reach(spark, case):
    folder, edges, users = case
    near = {u: [] for u in users}
    for a, b in edges:
        if (b, a) in edges:
            near[a].append(b)
    want = {}
    for first in users:  # in order, so the first of a group names it
        todo, group = [first], set()
        while first not in want and todo:
            user = todo.pop()
            if user not in group:
                group.add(user)
                todo += near[user]
        want |= {u: (first, len(group)) for u in group}
    got = friends.friend_groups_job(spark, folder).collect()
    assert len(got) == len(users)
    assert {r.uid: (r.group_id, r.group_size) for r in got} == want


def test_influence_solves_its_equation(spark, case):
    folder, edges, users = case
    n, at = len(users), {u: i for i, u in enumerate(users)}
    passes = np.zeros((n, n))
    for a, b in edges:
        passes[at[b], at[a]] = 1
    listed = passes.sum(axis=0)
    passes = np.where(listed > 0, passes / np.maximum(listed, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    got = {r.uid: r.influence for r in friends.friend_influence_job(spark, folder).collect()}
    assert np.allclose([got[u] for u in users], want, rtol=3e-4)


def test_no_edges(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert friends.friend_groups(none).count() == friends.influence(none).count() == 0


def test_influence_is_never_broadcast(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    rounds, stage = [], friends.stage

    def staged(df, name):
        if name == "influence":
            df.collect()  # adaptive execution has now chosen the joins
            rounds.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(friends, "stage", staged)
    assert friends.influence(edges).count() == 3
    assert rounds and all("SortMergeJoin" in plan and "BroadcastHashJoin" not in plan for plan in rounds)
