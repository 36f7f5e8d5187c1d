"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation is empty, or alternates user and assistant turns from a
user's to an assistant's, with at most one system turn before them.  Of all
edits that lead there, the cheapest are taken.  A row may be kept (K, free),
given the role user or assistant (R, 1) or deleted (D, 2); an empty turn of
either role may be inserted anywhere (I, 5).  Blank and repeated rows must go,
and a row that is cut off costs 5 more unless it goes.

One whole number says how good a way to edit is: its high digits are the cost,
its low digits the letters of the edits in order, padded with zeros at the end.
The least number is thus the cheapest way, and of equally cheap ones the first
in the alphabet.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwise.llm.storage import settle
from lendwise.operators.joins import join_on_groups

WHITE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5

#: Where a conversation can stand: nothing yet, after the system turn, after a
#: user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)

#: Rows after which the letters found so far are put aside, so that numbers stay short.
BLOCK = 32
_BITS = 3  # a letter's digit
_WIDTH = 2 * BLOCK + 3  # an insertion and an edit a row, two insertions at the end, the place of what went before
_COST = _BITS * _WIDTH
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTERS = " DIKR"

FINDINGS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _spoken(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, at, turn, role, mark, text), nulls in role and text as one space.
    Rows are in order by at (the turn, null first), role and mark, a digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    turn = F.col(turn_col).cast("bigint")
    named = turns.select(F.col(conv_col).alias("conv"), F.coalesce(turn, F.lit(-(2**63))).alias("at"), turn.alias("turn"), role.alias("role"), text.alias("text"))
    return named.withColumn("mark", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


@functools.cache
def _moves(state: int, initial: str, must_go: bool, cut_off: bool) -> list[tuple[int, int, int, int]]:
    """Ways on from ``state`` over one row: the new state, the letters' digits
    and their number, and the cost."""
    found = [(state, "D", DELETE)]
    if not must_go:
        extra = CUT_OFF if cut_off else 0
        if state == EMPTY and initial == "s":
            found.append((SYSTEM, "K", extra))
        for target, role in ((USER, "u"), (ASSISTANT, "a")):
            letter, cost = ("K", extra) if initial == role else ("R", extra + REROLE)
            due = (state == USER) == (target == ASSISTANT)
            found.append((target, letter, cost) if due else (target, "I" + letter, cost + INSERT))
    return [(after, _digits(letters), len(letters), cost) for after, letters, cost in found]


def _digits(letters: str) -> int:
    return functools.reduce(lambda made, letter: made << _BITS | _DIGITS[letter], letters, 0)


class Repair:
    """The cheapest edits of one conversation, whose rows are given in order.

    For every state the best way to it is known.  No way's letters begin with
    all letters of another one that covers the same rows and ends with a row's
    edit, so what is best up to a row stays best whatever follows.
    """

    def __init__(self):
        #: Per state: the number, how many digits are used, and the letters put aside.
        self.ways: dict[int, tuple[int, int, tuple | None]] = {EMPTY: (self._place(1), 1, None)}
        self.rows = 0

    @staticmethod
    def _place(rank: int) -> int:
        return rank << _BITS * (_WIDTH - 1)

    def add(self, initial: str, must_go: bool, cut_off: bool) -> None:
        best: dict[int, tuple[int, int, tuple | None]] = {}
        for state, (number, used, aside) in self.ways.items():
            for after, digits, n, cost in _moves(state, initial, must_go, cut_off):
                own = number + (cost << _COST) + (digits << _BITS * (_WIDTH - used - n))
                if after not in best or own < best[after][0]:
                    best[after] = own, used + n, aside
        self.ways = best
        self.rows += 1
        if self.rows % BLOCK == 0:
            self._put_aside()

    def _put_aside(self) -> None:
        """Replace the letters so far by their place in the alphabet."""
        low = (1 << _COST) - 1
        order = sorted(self.ways, key=lambda state: self.ways[state][0] & low)
        for rank, state in enumerate(order, 1):
            number, used, aside = self.ways[state]
            self.ways[state] = (number >> _COST << _COST) + self._place(rank), 1, (aside, _read(number, used))

    def result(self) -> tuple[int, str]:
        """The least cost, and the letters of its edits."""
        ends = []
        for state, (number, used, aside) in self.ways.items():
            missing = {SYSTEM: 2, USER: 1}.get(state, 0)
            closed = number + (missing * INSERT << _COST) + (_digits("I" * missing) << _BITS * (_WIDTH - used - missing))
            ends.append((closed, used + missing, aside))
        number, used, aside = min(ends, key=lambda end: end[0])
        parts = [_read(number, used)]
        while aside is not None:
            aside, letters = aside
            parts.append(letters)
        return number >> _COST, "".join(reversed(parts))


def _read(number: int, used: int) -> str:
    return "".join([_LETTERS[number >> _BITS * (_WIDTH - 1 - i) & 7] for i in range(1, used)])


def find_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits.

    One row per conversation: its id; ``gaps``, the turns missing between the
    first and the last; rows that are ``blank`` (white space), ``duplicate``
    (role and text stood there before) or ``truncated`` (no end mark), a row
    counting for the first of these that it is; ``illegal``, neighbours whose
    roles may not follow each other; ``cost`` and ``audit``, the letters of the
    edits in order.  A null conversation id is a conversation of its own; a
    null role or text is one space, and null turns come first.  Rows of one
    turn stand in the order of their roles, then of a digest.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    rows = _spoken(turns, conv_col, turn_col, role_col, text_col).select(
        "conv", "at", "turn", "role", "mark", (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("cut_off")
    )
    said = rows.groupBy("conv", "mark").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    again = said.where("last_at > first_at").drop("last_at")
    seen = join_on_groups(rows, again, ["conv", "mark"], "left").withColumn("seen", F.coalesce(F.col("at") > F.col("first_at"), F.lit(False)))
    ordered = seen.repartition("conv").sortWithinPartitions("conv", "at", "role", "mark")
    schema = StructType([ordered.schema["conv"], *StructType.fromDDL(FINDINGS)])
    compact = ordered.select("conv", "turn", F.left("role", F.lit(1)).alias("initial"), "mark", "blank", "cut_off", "seen")
    return compact.mapInArrow(_repairs, schema).withColumnRenamed("conv", conv_col)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per run of equal conversation ids, which may span batches."""
    kinds = [pa.int64()] * 6 + [pa.string()]
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    id_type, repair, own = pa.null(), None, None

    def finished() -> tuple:
        gaps = last - first + 1 - distinct if distinct else 0
        return own, gaps, *counts, illegal, *repair.result()

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate([id_type, *kinds])], names=names)

    for batch in batches:
        id_type, done = batch.schema.field(0).type, []
        for conv, turn, initial, mark, blank, cut_off, seen in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conv != own:
                if repair is not None:
                    done.append(finished())
                own, repair, counts, illegal = conv, Repair(), [0, 0, 0], 0
                first = last = before = previous = None
                distinct = 0
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            repeated = seen or (turn, mark) == previous
            fault = 0 if blank else 1 if repeated else 2 if cut_off else None
            if fault is not None:
                counts[fault] += 1
            if before is not None and before + initial not in ("su", "ua", "au"):
                illegal += 1
            before, previous = initial, (turn, mark)
            repair.add(initial, blank or repeated, cut_off)
        yield table(done)
    if repair is not None:
        yield table([finished()])


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after the edits that ``find_repairs`` gives for them.

    Columns: the conversation's id, ``place`` from 1, ``edit`` (K, R or I),
    ``role`` and ``text``.  Rows of a conversation lie in one partition, side by
    side and in order.  The letters stream beside the rows, so a conversation's
    texts need not fit in memory.
    """
    spoken = _spoken(turns, conv_col, turn_col, role_col, text_col)
    letters = repairs.select(F.col(conv_col).alias("conv"), F.col("audit"))
    both = spoken.select("conv", "at", "role", "mark", "text").unionByName(letters, allowMissingColumns=True)
    # The letters have no turn, so they come before the conversation's rows.
    ordered = both.repartition("conv").sortWithinPartitions("conv", "at", "role", "mark").select("conv", "audit", "role", "text")
    schema = StructType([ordered.schema["conv"], *StructType.fromDDL("place bigint, edit string, role string, text string")])
    return ordered.mapInArrow(_edited, schema).withColumnRenamed("conv", conv_col)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv", "place", "edit", "role", "text"]
    for batch in batches:
        made = []
        for conv, audit, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if audit is not None:
                letters, at, place, due = audit, 0, 0, "user"
                rest = len(audit.rstrip("I"))  # what follows is put after the last row
            else:
                while letters[at] == "I":
                    place, at = place + 1, at + 1
                    made.append((conv, place, "I", due, ""))
                    due = "assistant" if due == "user" else "user"
                edit, at = letters[at], at + 1
                if edit != "D":
                    place += 1
                    made.append((conv, place, edit, due if edit == "R" else role, text))
                    if edit == "R" or role[:1] != "s":
                        due = "assistant" if due == "user" else "user"
            if at == rest:
                for at in range(rest, len(letters)):
                    place += 1
                    made.append((conv, place, "I", due, ""))
                    due = "assistant" if due == "user" else "user"
                rest = -1
        kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in made], kind) for i, kind in enumerate(kinds)], names=names)


def repair_chats(turns: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """Findings per conversation, and the repaired turns."""
    repairs = settle(find_repairs(turns, **columns), "chat-repairs")
    return repairs, repaired_turns(turns, repairs, **columns)
