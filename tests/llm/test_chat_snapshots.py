"""Chats recovered from their snapshots, against a direct comparison of all lists."""

import collections
import os
import random

import pytest

from lakelens.llm import chat_format, jobs

SCHEMA = "snapshot_id long, messages array<struct<role: string, text: string>>, conv string, n int"


def chats_by_hand(snapshots):
    """``{id: n_snapshots}`` of the lists that no other list continues."""
    same = collections.defaultdict(list)
    for key, messages in snapshots:
        if messages:
            same[tuple(tuple(m) if m else (None, None) for m in messages)].append(key)
    continued = {m[:n] for m in same for n in range(1, len(m))}
    return {min(ids): sum(len(same.get(m[:n], ())) for n in range(1, len(m) + 1))
            for m, ids in same.items() if m not in continued}


def test_made_up_snapshots(spark, monkeypatch):
    """Chat turns made up for the test: equal openings, branches, nulls beside empty texts, and repeats."""
    monkeypatch.setattr(chat_format, "BLOCK_TURNS", 3)
    pick = random.Random(7)
    turns = [("user", "hi"), ("user", "Hi"), ("user", None), ("user", ""), (None, "hi"), (None, None), None, ("hi", "user")]
    chats = [[pick.choice(turns) for _ in range(pick.randint(1, 9))] for _ in range(40)]
    lists = [c[:n] for c in chats for n in range(1, len(c) + 1) if pick.random() < 0.7]
    lists += [None, [], [None], [(None, None)], [("user", "hi")] * 7, [("user", "hi")] * 8] + lists[:9]
    pick.shuffle(lists)
    rows = [(i * 3, m, "kept", i) for i, m in enumerate(lists)]
    found = chat_format.collapse_snapshots(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.snapshot_id: r.n_snapshots for r in found} == chats_by_hand([r[:2] for r in rows])
    assert len(found) == len({r.snapshot_id for r in found})
    assert all((r.conv, r.n * 3) == ("kept", r.snapshot_id) for r in found)
    assert chat_format.collapse_snapshots(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_chats_of_the_log(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    log = spark.read.parquet(f"{root}/chat_snapshots.parquet").collect()
    chats = jobs.whole_chats(spark, root)
    found = chats.collect()
    assert {r.snapshot_id: r.n_snapshots for r in found} == chats_by_hand([(r.snapshot_id, r.messages) for r in log])
    messages = {r.snapshot_id: r.messages for r in log}
    assert all(r.messages == messages[r.snapshot_id] for r in found)
    again = chat_format.collapse_snapshots(chats.drop("n_snapshots")).collect()
    assert {r.snapshot_id for r in again} == {r.snapshot_id for r in found}
