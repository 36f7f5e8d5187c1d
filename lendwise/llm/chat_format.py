"""Chats as token ids with a loss mask.

A turn is ``<|turn|>`` role ``<|text|>`` text ``<|end|>``.  The three marks are
reserved ids above the vocabulary, so no text can produce them; role and text
are encoded apart, so no token spans a mark.  Strings in a text that look like
a control string of this or another common template are escaped reversibly.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.byte_bpe import ByteBpe, int_arrays, int_lists

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROLS = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: A control string with any number of backslashes after its first character.
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    """No control string is left; one with backslashes in it gets one more."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def format_chats(turns: DataFrame, bpe: ByteBpe | None = None, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, turn, role, token_ids, loss_mask) of each turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation
    is the rows of its ``conv_id`` one after the other, by turn, then role,
    then text, nulls first; repeated rows stay, and null is a conversation of
    its own.  It is never held as a whole, so it may be of any length.  A null
    role or text counts as empty.  The mask is 1 on texts of role
    ``learn_from`` and on the mark that ends them, else 0.
    """
    bpe = bpe or ByteBpe()

    @F.arrow_udf("struct<token_ids:array<int>,loss_mask:array<int>>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        begin, middle, end = range(bpe.size, bpe.size + 3)
        ids, masks = [], []
        for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            head, body = bpe.encode(role or ""), bpe.encode(escape(text or ""))
            own = np.empty(len(head) + len(body) + 3, np.int32)
            text_at = len(head) + 2
            own[0], own[1 : text_at - 1], own[text_at - 1], own[text_at:-1], own[-1] = begin, head, middle, body, end
            mask = np.zeros(len(own), np.int32)
            mask[text_at:] = (role or "") == learn_from
            ids.append(own)
            masks.append(mask)
        return pa.StructArray.from_arrays([int_lists(ids), int_lists(masks)], names=["token_ids", "loss_mask"])

    # Spark repeats a deterministic function for each field taken of its result.
    formatted = assemble.asNondeterministic()("role", "text").alias("formatted")
    return turns.select("conv_id", "turn", "role", formatted).select("conv_id", "turn", "role", "formatted.*")


def read_chats(formatted: DataFrame, bpe: ByteBpe | None = None) -> DataFrame:
    """What the ids and masks say: (conv_id, turn, role, said) of each turn.

    ``said`` holds the turn's ``role`` and unescaped ``text``, as ``learned``
    the unescaped text under the mask, null if there is none, and as
    ``rendered`` the whole turn as text, marks spelled out and control strings
    still escaped.
    """
    bpe = bpe or ByteBpe()
    fields = ("role", "text", "learned", "rendered")

    @F.arrow_udf("struct<role:string,text:string,learned:string,rendered:string>")
    def parse(ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for own, mask in zip(int_arrays(ids), int_arrays(masks), strict=True):
            marks = np.flatnonzero(own >= bpe.size).tolist()
            role, text = (bpe.decode(own[a + 1 : b]).decode() for a, b in pairwise(marks))
            under = own[mask > 0]
            learned = unescape(bpe.decode(under[under < bpe.size]).decode()) if len(under) else None
            begin, middle, end = (MARKS[own[mark] - bpe.size] for mark in marks)
            rows.append((role, unescape(text), learned, f"{begin}{role}{middle}{text}{end}"))
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(len(fields))], names=list(fields))

    said = parse.asNondeterministic()("token_ids", "loss_mask").alias("said")
    return formatted.select("conv_id", "turn", "role", said)
