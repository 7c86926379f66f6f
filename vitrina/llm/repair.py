"""Repair of damaged conversations by the cheapest edits.

A sound conversation starts with at most one system message, and then user and
assistant take turns, the assistant last. Each message is kept (K), given to
another role (R) or deleted (D), and missing messages are inserted (I), so that
the rest is sound; blank and repeated messages must go. Which edits are cheapest
follows from a dynamic program over the messages from the last to the first; of
equally cheap repairs, the one whose letters come first in the alphabet counts.

Conversations reach the program as one character a message, so that it needs no
texts: long ones are put together from pieces, and many are solved at once. The
edits go back to the messages in one ordered pass that holds one conversation's
letters and one message at a time.

Null roles and texts count as one space. Messages are ordered by their number
(nulls first), and equal numbers by a hash of role and text; a null conversation
id is one conversation. Repeated rows are repeated messages."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vitrina.llm.common import SLICE_BYTES, stored, with_text_columns

#: What edits cost; messages cut off in mid-sentence cost extra if they stay.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPACE = r"\x20\x09-\x0D"
#: Message numbers that share one piece of a conversation's characters.
PIECE = 4096
#: Messages that are solved together; a longer conversation is solved alone.
TOGETHER = 1 << 17
NEVER = 1 << 40

# States: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = np.array([USER, USER, ASSISTANT, USER])
LETTERS = " DIKR"
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A message's character is chr(65 + 3 * role + fault); roles by initial, then other ones.
INITIALS, FAULTS = "sua", {"none": 0, "goes": 1, "cut_off": 2}


def keyed_messages(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text`` and two hashes of role and text."""
    out = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                      F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"),
                      F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    return out.withColumns({"k1": F.xxhash64("role", "text"), "k2": F.xxhash64(F.lit(1), "role", "text")})


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """A join in which nulls match, with the left side's keys."""
    right = right.select(*[F.col(k).alias("_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys]
    return left.join(right, on, how).drop(*["_" + k for k in keys])


def patterns(messages: DataFrame) -> DataFrame:
    """Per conversation: ``pattern`` (one character a message) and the counts
    ``gaps``, ``blank``, ``duplicate`` and ``truncated``.

    Equal messages of one number are counted before anything else is grouped,
    and each conversation's characters are gathered piece by piece."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "", 3).otherwise(F.coalesce(F.nullif(F.instr(F.lit(INITIALS), initial), F.lit(0)) - 1, F.lit(3)))
    told = messages.select("conv", "turn", "k1", "k2", role.alias("role"),
                           (~F.col("text").rlike(f"[^{SPACE}]")).alias("is_blank"),
                           (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("is_cut"))
    alike = stored(told.groupBy(*told.columns).agg(F.count(F.lit(1)).alias("copies")), "messages")
    first = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first")
    again = alike.where("NOT is_blank").groupBy("conv", "k1", "k2").agg(first, F.count(F.lit(1)).alias("turns")).where("turns > 1")
    alike = _joined(alike, again.drop("turns"), ["conv", "k1", "k2"])
    earlier = F.coalesce(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn") > F.col("first"), F.lit(False))
    letter = lambda fault: F.char(F.lit(65) + F.col("role") * 3 + fault)
    goes = letter(F.lit(FAULTS["goes"]))
    repeats = F.when(F.col("is_blank"), 0).otherwise(F.col("copies") - F.when(earlier, 0).otherwise(1))
    head = F.when(F.col("is_blank") | earlier, goes).otherwise(letter(F.when(F.col("is_cut"), FAULTS["cut_off"]).otherwise(0)))
    marked = alike.select(
        "conv", "turn", F.expr(f"turn div {PIECE}").alias("piece"),
        F.struct("turn", "k1", "k2", F.concat(head, F.repeat(goes, (F.col("copies") - 1).cast("int"))).alias("letters")).alias("message"),
        F.when(F.col("is_blank"), F.col("copies")).otherwise(0).alias("blank"), repeats.alias("duplicate"),
        (~F.col("is_blank") & ~earlier & F.col("is_cut")).cast("long").alias("truncated"))
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    letters = lambda rows: F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda r: r["letters"]), "")
    pieces = marked.groupBy("conv", "piece").agg(
        letters("message").alias("letters"), F.countDistinct("turn").alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), *counts)
    return pieces.groupBy("conv").agg(
        letters(F.struct("piece", "letters")).alias("pattern"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"), *counts)


def cheapest(text: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every message and state (and, after each conversation, its end): the
    cost of repairing what follows, the first letter of the cheapest repair with
    the least letters, and the node to which that edit leads.

    ``starts`` are the conversations' places in ``text``; the nodes of
    conversation c from message i on begin at 4 * (starts[c] + i + c)."""
    codes = np.frombuffer(text.encode("ascii"), np.uint8).astype(np.int64) - 65
    lengths = np.diff(np.append(starts, len(codes)))
    base = starts + np.arange(len(starts))
    cost = np.full((len(codes) + len(starts), 4), NEVER, np.int64)
    letter = np.zeros(cost.shape, np.int8)
    nodes = np.arange(cost.size).reshape(cost.shape)
    target = nodes.copy()
    order = np.argsort(-lengths, kind="stable")
    states = np.arange(4)

    def insert(at: np.ndarray) -> None:
        # One missing message after another; no cheapest repair inserts more than two in a row.
        for _ in range(2):
            other = cost[at][:, WANTED] + INSERT
            better = (other < cost[at]) | ((other == cost[at]) & (letter[at] > 2))
            cost[at] = np.where(better, other, cost[at])
            letter[at] = np.where(better, 2, letter[at])
            target[at] = np.where(better, nodes[at][:, WANTED], target[at])

    ends = base + lengths
    cost[ends[:, None], [START, ASSISTANT]] = 0
    insert(ends)
    for left in range(1, int(lengths.max(initial=0)) + 1):
        there = order[:np.searchsorted(-lengths[order], -left, "right")]
        at = ends[there] - left
        role, fault = np.divmod(codes[starts[there] + lengths[there] - left], 3)
        stays = np.where(fault == FAULTS["goes"], NEVER, np.where(fault == FAULTS["cut_off"], CUT_OFF, 0))[:, None]
        after = cost[at + 1]
        fits = role[:, None] + 1 == WANTED[None]
        kept_as = np.where(role == 0, SYSTEM, 0)[:, None] * (states == START) + fits * WANTED
        choices = [after + DELETE,
                   np.where(kept_as > 0, np.take_along_axis(after, kept_as, 1) + stays, NEVER),
                   after[:, WANTED] + stays + REROLE]
        places = [np.broadcast_to(states, after.shape), kept_as, np.broadcast_to(WANTED, after.shape)]
        best = np.argmin(choices, 0)  # the first of equals, which has the least letter
        cost[at] = np.choose(best, choices)
        letter[at] = np.array([1, 3, 4])[best]
        target[at] = 4 * (at + 1)[:, None] + np.choose(best, places)
        insert(at)
    return cost, letter, target


def audits(text: str, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The letters of each conversation's repair, and its cost.

    Letters that leave a node by a cheapest edit differ, so that the first one
    picks the edit. Nodes are then ranked by the first two, four, eight letters
    and so on of what follows, by the ranks of a node and of the node that its
    pointer has reached; meanwhile each path doubles by the same pointers.
    Conversations of equal rank share one audit, which is read off once."""
    cost, letter, pointer = cheapest(text, starts)
    first = 4 * (starts + np.arange(len(starts)))
    letter, pointer = letter.ravel(), pointer.ravel()
    words = np.full(len(starts), "", object)
    rank, left = letter.astype(np.int64), np.flatnonzero(letter[first])
    path = first[left][:, None]
    while len(left):
        path = np.concatenate([path, pointer[path]], 1)
        rank = np.unique(rank * len(rank) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        done = letter[pointer[path[:, 0]]] == 0
        _, sample, same = np.unique(rank[path[done, 0]], return_index=True, return_inverse=True)
        found = ["".join(LETTERS[i] for i in letter[p]).rstrip() for p in path[done][sample]]
        words[left[done]] = np.array([*found, ""], object)[same]
        left, path = left[~done], path[~done]
    return words.tolist(), cost.ravel()[first]


def repair_plans(messages: DataFrame) -> DataFrame:
    """The counts of ``patterns`` and, per conversation, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``."""
    fields = [T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]
    allowed = np.zeros((4, 4), bool)
    for a, b in ("su", "ua", "au"):
        allowed[INITIALS.index(a), INITIALS.index(b)] = True

    def solve(texts: list[str]) -> tuple[list[int], list[int], list[str]]:
        starts = np.cumsum([0, *map(len, texts)])
        text = "".join(texts)
        roles = (np.frombuffer(text.encode("ascii"), np.uint8) - 65) // 3
        wrong = np.concatenate([[0], ~allowed[roles[:-1], roles[1:]], [0]])[:len(text) + 1]
        wrong[starts] = 0  # neighbours of two conversations
        total = np.concatenate([[0], np.cumsum(wrong)])
        letters, cost = audits(text, starts[:-1])
        return (total[starts[1:]] - total[starts[:-1]]).tolist(), cost.tolist(), letters

    def start():
        def run(texts: list[str]) -> list[pa.Array]:
            out, held, size = ([], [], []), [], 0
            for i, text in enumerate(texts):
                held.append(text)
                size += len(text)
                if size >= TOGETHER or i + 1 == len(texts) or size + len(texts[i + 1]) > TOGETHER:
                    for column, values in zip(out, solve(held)):
                        column += values
                    held, size = [], 0
            return [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())]

        return run

    return with_text_columns(patterns(messages), "pattern", T.StructType(fields), start).drop("pattern")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)],
                                      schema=schema)


def repaired_messages(messages: DataFrame, plans: DataFrame, rows_per_batch: int = 2048) -> DataFrame:
    """The messages of the repaired conversations: ``conv``, ``place`` from 0,
    ``edit`` (K, R or I), ``role`` and ``text`` (empty if inserted).

    Each conversation's plan is sorted before its messages. A partition holds
    whole conversations, in order."""
    blank = lambda *names: [F.lit(None).cast(messages.schema[n].dataType).alias(n) for n in names]
    plan = plans.select("conv", F.lit(0).alias("kind"), *blank("turn", "k1", "k2", "role"), F.col("audit").alias("text"))
    lines = messages.select("conv", F.lit(1).alias("kind"), "turn", "k1", "k2", "role", "text")
    ordered = plan.unionByName(lines).repartition("conv").sortWithinPartitions("conv", "kind", "turn", "k1", "k2")
    schema = T.StructType([messages.schema["conv"], *T._parse_datatype_string("place long, edit string, role string, text string").fields])
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        out, size, at, place, state, audit = [], 0, 0, 0, START, ""
        for batch in batches:
            for row in batch.to_pylist():
                reading = row["kind"] == 1
                if not reading:
                    at, place, state, audit = 0, 0, START, row["text"]
                # One message takes one letter; insertions around it take none.
                while at < len(audit) and (audit[at] == "I" or reading):
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role, text = row["role"], row["text"]
                        if edit == "K":
                            state = SYSTEM if role[:1] == "s" else int(WANTED[state])
                        else:
                            state = int(WANTED[state])
                            role, text = ROLES[state], "" if edit == "I" else text
                        out.append((row["conv"], place, edit, role, text))
                        place, size = place + 1, size + len(text)
                    if edit != "I":
                        reading = False
                if len(out) >= rows_per_batch or size > SLICE_BYTES:
                    yield _batch(out, arrow_schema)
                    out, size = [], 0
        yield _batch(out, arrow_schema)

    return ordered.mapInArrow(run, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation's ``role:text`` lines, from the
    ordered partitions of ``repaired_messages``; a conversation without messages
    has no row."""
    schema = T.StructType([repaired.schema["conv"], T.StructField("digest", T.StringType())])

    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        last, digest = None, None
        for batch in batches:
            out = []
            for row in batch.select(["conv", "place", "role", "text"]).to_pylist():
                if row["place"] == 0:
                    if digest:
                        out.append((last, digest.hexdigest()))
                    last, digest = row["conv"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield _batch(out, arrow_schema)
        if digest:
            yield _batch([(last, digest.hexdigest())], arrow_schema)

    return repaired.mapInArrow(run, schema)


def repair_report(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Per conversation: its faults, the cost and letters of its repair, and the
    digest of the repaired text."""
    messages = keyed_messages(rows, conv_col, turn_col, role_col, text_col)
    plans = stored(repair_plans(messages), "plans")
    sums = digests(repaired_messages(messages, plans))
    empty = F.lit(hashlib.sha256().hexdigest())
    return _joined(plans, sums, ["conv"]).select(
        F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", empty).alias("repaired_sha256"))
