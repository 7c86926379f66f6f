"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

import numpy as np

from vitrina.llm import repair

SCHEMA = "conv_id string, turn int, role string, text string, cost string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(messages: list[tuple[str, str]]) -> tuple:
    """Faults, cost, letters and repaired lines by trying the cheapest edits first."""
    faults, seen = [], set()
    for role, text in messages:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, state, out = heapq.heappop(heap)
        if i == len(messages) and state in ("", "a"):
            break
        if (i, state) in done:
            continue
        done.add((i, state))

        def say(price, letter, step, role, text):
            if role[:1] and role[:1] in NEXT[state]:
                heapq.heappush(heap, (cost + price, letters + letter, i + step, role[:1], (*out, f"{role}:{text}")))

        for role in ("user", "assistant"):
            say(3, "I", 0, role, "")
        if i < len(messages):
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, state, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                say(extra, "K", 1, *messages[i])
                for role in ("user", "assistant"):
                    say(3 + extra, "R", 1, role, messages[i][1])
    return tuple(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, letters, "\n".join(out)


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(5)
    texts = ["Hi.", "Why?", "cut off", "", " \n", "Fine!  ", "a. b", "中。", "."]
    conversations = {f"c{c}": [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(texts))
                               for _ in range(pick.choice([1, 2, 3, 5, 9, 30]))] for c in range(150)}
    rows = [(c, 10 * i + 3, role, text, "x") for c, messages in conversations.items() for i, (role, text) in enumerate(messages)]
    pick.shuffle(rows)
    got = repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 150
    for r in got:
        messages = conversations[r.conv_id]
        faults, cost, letters, repaired = search(messages)
        assert ((r.blank, r.duplicate, r.truncated), r.cost, r.audit) == (faults, cost, letters), messages
        assert r.repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(messages, messages[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs) and r.gaps == 9 * (len(messages) - 1)


def test_odd_rows(spark):
    rows = [(None, None, None, None, ""), (None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Yes.", ""),
            ("b", 4, "user", "Same.", ""), ("b", 4, "user", "Same.", ""), ("b", -4, "user", "First.", ""), ("b", None, "user", "Same.", "")]
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[None].audit, got[None].blank, got[None].gaps) == ("DKK", 1, 0)
    assert (got["b"].duplicate, got["b"].gaps, got["b"].audit) == (2, 7, "KRDD")
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repaired_messages_keep_texts(spark):
    rows = [("a", 1, "user", "Hi.", ""), ("a", 2, "user", "Still there?", ""), ("a", 3, "assistant", " ", ""), ("a", 4, "assistant", "Yes.", "")]
    messages = repair.keyed_messages(spark.createDataFrame(rows, SCHEMA), "conv_id", "turn", "role", "text")
    got = repair.repaired_messages(messages, repair.repair_plans(messages)).orderBy("place").collect()
    assert [tuple(r)[1:] for r in got] == [(0, "K", "user", "Hi."), (1, "I", "assistant", ""), (2, "K", "user", "Still there?"), (3, "K", "assistant", "Yes.")]


def test_long_conversation_beside_short_ones():
    sound = chr(65 + 3) + chr(65 + 6)
    text = sound * 20_000 + chr(65 + 3) * 3 + sound
    words, cost = repair.audits(text, np.array([0, 40_000, 40_001, 40_002, 40_003]))
    assert words == ["K" * 40_000, "KI", "KI", "KI", "KK"] and cost.tolist() == [0, 3, 3, 3, 0]
