"""Cheapest repairs against a search over all edits; all turns are made up."""

import heapq
import random

import pytest

from lendwise.llm import chat_repair
from lendwise.llm.chat_repair import Repair, repair_chats

WHITE = " \t\n\x0b\f\r"


def least_edits(rows):
    """(cost, letters) by a search that tries every edit at every point."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, said = heapq.heappop(queue)
        if (i, said) in done:
            continue
        done.add((i, said))
        if i == len(rows) and said in ("", "a"):
            return cost, letters
        # What was said last decides what may follow; a system turn only starts.
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[said]
        for role in set(follow) & set("ua"):
            heapq.heappush(queue, (cost + 5, letters + "I", i, role))
        if i < len(rows):
            initial, must_go, cut_off = rows[i]
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, said))
            if not must_go:
                extra = 5 if cut_off else 0
                if initial and initial in follow:
                    heapq.heappush(queue, (cost + extra, letters + "K", i + 1, initial))
                for role in set(follow) & set("ua"):
                    heapq.heappush(queue, (cost + 1 + extra, letters + "R", i + 1, role))


@pytest.mark.parametrize("block", [1, 2, 32])
def test_least_edits(block, monkeypatch):
    monkeypatch.setattr(chat_repair, "BLOCK", block)
    draw = random.Random(5)
    for _ in range(400):
        rows = [(draw.choice("uuaasx"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randint(1, 9))]
        repair = Repair()
        for row in rows:
            repair.add(*row)
        assert repair.result() == least_edits(rows), rows


def plain_findings(turns):
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0))
    rows = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in turns]
    counts, seen, marked = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit = least_edits(marked)
    repaired, at, due = [], 0, "user"
    for letter in audit:
        if letter == "I":
            repaired.append((due, ""))
        else:
            role, text = rows[at][1:]
            at += 1
            if letter == "D":
                continue
            repaired.append((role if letter == "K" else due, text))
            if role[:1] == "s" and letter == "K":
                continue
        due = "assistant" if due == "user" else "user"
    return (gaps, *counts.values(), illegal, cost, audit), repaired


def test_repaired_tables(spark):
    draw = random.Random(11)
    texts = ["Yes.", "No!", "Well", "", " \n", "So?  ", None, "a.b", "é. "]
    chats = {}
    for conv in [None, *range(60)]:
        n = 150 if conv == 7 else draw.randint(1, 8)  # one is longer than the block of rows whose letters stay in a number
        turns = [(None, "user", "First.")] * (conv == 3) + [(t, draw.choice(["user", "assistant", "assistant", "system", None, ""]), draw.choice(texts) if draw.random() < 0.5 else f"Text {t}.") for t in range(0, 2 * n, draw.randint(1, 2))]
        chats[conv] = turns + turns[1:2]
    rows = [(conv, *turn, "clash") for conv, turns in chats.items() for turn in turns]
    draw.shuffle(rows)
    found, repaired = repair_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, mark string"))
    findings = {r[0]: tuple(r)[1:] for r in found.collect()}
    said = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id or -1, r.place)):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, turns in chats.items():
        counts, texts_left = plain_findings(turns)
        assert findings[conv] == counts, conv
        assert said.get(conv, []) == texts_left, conv


def test_no_turns(spark):
    found, repaired = repair_chats(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    assert found.count() == repaired.count() == 0
