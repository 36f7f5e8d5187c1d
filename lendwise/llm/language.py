"""Languages of texts, with the spans of each where a text mixes several.

Every word gets a score per language from the letter groups in it; its script
says which languages come into question at all.  The best sequence of languages
over a text's words (Viterbi) pays a penalty for every switch, so that single
foreign-looking words don't break a span.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Code point ranges of scripts; letters elsewhere form one more group.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}
#: Longer runs of letters are cut, so that scripts without spaces have words too.
LONGEST_WORD = 24
#: Letter groups have 2, 3 or 4 letters, and share this many counters per length.
ORDERS, BUCKETS = (2, 3, 4), 1 << 15
#: A language is in question for a script that at least this share of its words has.
SCRIPT_SHARE = 0.01
#: Letters scored at a time, and scores (words times languages) held at a time.
_LETTERS_AT_ONCE, _SCORES_AT_ONCE = 1 << 18, 1 << 22
UNKNOWN = "und"


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its script from 1 (0: no part of a word), and its lower case."""
    points = range(sys.maxunicode + 1)
    kinds = np.array([unicodedata.category(chr(p))[0] in "LM" for p in points])
    script = np.where(kinds, len(SCRIPT_RANGES) + 1, 0).astype(np.uint8)
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            own = script[first : last + 1]
            own[own > 0] = number
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for point in np.flatnonzero(kinds[:0x20000]).tolist():
        if len(small := chr(point).lower()) == 1:
            lower[point] = ord(small)
    return script, lower


def _words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end."""
    inside = np.concatenate([[False], _letters()[0][points] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    pieces = -(-(ends - starts) // LONGEST_WORD)
    if len(pieces) and pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + nth * LONGEST_WORD
        ends = np.minimum(starts + LONGEST_WORD, np.repeat(ends, pieces))
    return starts, ends


def _groups(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The counters that each letter and each word's end fall in, one array per
    order, and where each word begins in them."""
    sizes = ends - starts + 1
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - firsts, sizes)
    last = firsts + sizes - 1
    at[last] = 0
    letter = _letters()[1][points[at]]
    letter[last] = 0
    found, mixed = [], letter
    for order in range(2, max(ORDERS) + 1):
        letter = np.concatenate([[np.uint32(0)], letter[:-1]])  # the letter before, none before a word
        letter[firsts] = 0
        mixed = mixed * np.uint32(0x01000193) + letter
        if order in ORDERS:
            found.append(((mixed * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64) + len(found) * BUCKETS)
    return found, firsts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Log-likelihood per counter and language, less the mean over languages.
    weights: np.ndarray
    #: Whether a language is in question, per script and language.
    in_question: np.ndarray

    def word_scores(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        done = 0
        while done < len(starts):
            stop = max(done + 1, int(np.searchsorted(ends, starts[done] + _LETTERS_AT_ONCE)))
            groups, firsts = _groups(points, starts[done:stop], ends[done:stop])
            scores[done:stop] = np.add.reduceat(sum(self.weights[own] for own in groups), firsts, axis=0)
            done = stop
        fits = self.in_question[_letters()[0][points[starts]]]
        return np.where(fits, scores, scores.min(axis=1, initial=0, keepdims=True) - 20)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 5000) -> LanguageModel:
    """Learn from labelled texts, of each language about ``docs_per_language``
    at most, chosen by a hash of the text; copies count once.  Rows without a
    label or a text teach nothing; without any others the model knows no language."""
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0), bool))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, docs_per_language / n)])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def count(texts: pa.Table) -> pa.Table:
        counts = np.zeros(len(ORDERS) * BUCKETS, np.int64)
        scripts = np.zeros(len(SCRIPT_RANGES) + 2, np.int64)
        for text in texts.column("text").to_pylist():
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            starts, ends = _words(points)
            if len(starts):
                scripts += np.bincount(_letters()[0][points[starts]], minlength=len(scripts))
                for own in _groups(points, starts, ends)[0]:
                    counts += np.bincount(own, minlength=len(counts))
        return pa.table({"lang": texts.column("lang").slice(0, 1), "counts": [counts], "scripts": [scripts]})

    rows = sorted(chosen.groupBy("lang").applyInArrow(count, "lang string, counts array<bigint>, scripts array<bigint>").collect())
    counts = np.array([r["counts"] for r in rows], np.float64).reshape(len(rows), len(ORDERS), BUCKETS) + 0.5
    logs = np.log(counts / counts.sum(axis=2, keepdims=True)).reshape(len(rows), -1).T / len(ORDERS)
    scripts = np.array([r["scripts"] for r in rows], np.float64).T
    fits = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    fits[~fits.any(axis=1)] = True
    return LanguageModel(tuple(r["lang"] for r in rows), (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32), fits)


def best_sequence(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word: of all sequences over a text, the one with
    the greatest sum of scores less ``penalty`` per switch.

    ``scores`` has the texts' words one after another, ``sizes`` their numbers.
    All texts go forward together, a word at a time.
    """
    order = np.argsort(-sizes, kind="stable")
    first, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than the step
    every = np.arange(scores.shape[1])
    came = np.empty(scores.shape, np.int16)  # the language before, if a word has this one
    best = scores[first[: running[0]]] if steps else scores
    for step in range(1, steps):
        n = running[step]
        so_far, rows = best[:n], first[:n] + step
        top = so_far.argmax(axis=1)
        switched = so_far[np.arange(n), top][:, None] - penalty
        came[rows] = np.where(so_far < switched, top[:, None], every)
        best[:n] = np.maximum(so_far, switched) + scores[rows]
    found = np.empty(len(scores), np.int16)
    now = best.argmax(axis=1) if steps else found
    for step in range(steps - 1, -1, -1):
        n = running[step]
        rows = first[:n] + step
        found[rows] = now[:n]
        if step:
            now[:n] = came[rows, now[:n]]
    return found


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language", penalty: float = 15.0) -> DataFrame:
    """``docs`` with the struct ``into``: ``lang``, the language of most letters;
    ``score``, their share; ``spans`` of one language each (start, end, lang; code
    points, end exclusive).

    A text that is null or has no letter is ``und`` with score 0 and no spans,
    and so is every text if the model knows no language.
    Of equally frequent languages the first in the alphabet wins.
    """
    result = "lang string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"
    if not model.languages:
        return docs.withColumn(into, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().alias("spans")).cast(StructType.fromDDL(result)))
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def judged(texts: list[str | None]) -> pa.Array:
        points = np.frombuffer("\n".join([text or "" for text in texts]).encode("utf-32-le"), np.uint32)
        begins = np.concatenate([[0], np.cumsum([len(text or "") + 1 for text in texts])])
        starts, ends = _words(points)
        owner = np.searchsorted(begins, starts, side="right") - 1
        sizes = np.bincount(owner, minlength=len(texts))
        words = best_sequence(model.word_scores(points, starts, ends), sizes, penalty) if len(starts) else np.zeros(0, np.int16)
        share = np.zeros((len(texts), len(model.languages)))
        np.add.at(share, (owner, words), ends - starts)
        total = share.sum(axis=1)
        lang = np.where(total > 0, share.argmax(axis=1), len(model.languages))
        score = share.max(axis=1) / np.maximum(total, 1)
        opens = np.ones(len(words), bool)
        opens[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        closes = np.append(opens[1:], True)[: len(words)]
        shift = begins[owner[opens]]
        spans = pa.StructArray.from_arrays([pa.array(starts[opens] - shift), pa.array(ends[closes] - shift), names.take(pa.array(words[opens]))], names=["start", "end", "lang"])
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[opens], minlength=len(texts)))]).astype(np.int32)
        return pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds), spans)], names=["lang", "score", "spans"])

    @F.arrow_udf(result)
    def label(texts: pa.Array) -> pa.Array:
        made, part, letters = [], [], 0
        for text in texts.to_pylist():
            part.append(text)
            letters += len(text or "")
            if letters * len(model.languages) > _SCORES_AT_ONCE:
                made.append(judged(part))
                part, letters = [], 0
        return pa.concat_arrays([*made, judged(part)] if part or not made else made)

    # Spark repeats a deterministic function for every field that is read.
    return docs.withColumn(into, label.asNondeterministic()(F.col(text_col)))
