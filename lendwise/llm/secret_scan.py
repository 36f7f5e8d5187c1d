"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern.  Other strings of one encoding's alphabet
pass a battery of randomness tests: chi-squared uniformity over the alphabet,
runs above and below its middle, and serial correlation.  A random string
gives every p-value equally often, an ordinary one mostly small ones, so the
share of false finds at any cut-off can be estimated from all strings of the
corpus, for each encoding and length; where those are few, strings of similar
length and encoding and what is usual count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known forms in the order in which spans are listed, with the fewest characters each must have.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
_HAS_DIGIT, _HAS_LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")

#: Encodings from the narrowest alphabet to the widest.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
_SETS = {name: frozenset(letters) for name, letters in ALPHABETS.items()}
BINS = 50
#: A class of fewer strings than this leans on its neighbours and on what is usual.
ENOUGH = 100
#: Strings that stand for what is usual, half of them random; neighbours count as no more either.
USUAL = 60

Span = tuple[str, int, int]


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets", false_share: float = 0.1) -> DataFrame:
    """``docs`` with the secrets of each whole text as an array of spans.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    in order of start, then of ``KINDS``.  Strings found only by the tests are
    of kind "random", lie outside all other spans and are kept while at most
    ``false_share`` of them are estimated to be ordinary.  A null or empty
    text has no spans.  An existing column of that name is replaced.
    """
    cutoffs = random_cutoffs(docs, text_col, false_share)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "", cutoffs)] for text in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def mask_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.1) -> DataFrame:
    """``docs`` with every secret in its text replaced by its kind in brackets.

    Of overlapping spans the first to start is replaced, up to where the last
    of them ends.  Null texts stay null; other columns are untouched.
    """
    cutoffs = random_cutoffs(docs, text_col, false_share)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else _masked(text, secret_spans(text, cutoffs)) for text in texts.to_pylist()], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def secret_spans(text: str, cutoffs: dict[tuple[str, int], float]) -> list[Span]:
    """All spans of one text; ``cutoffs`` as from :func:`random_cutoffs`."""
    known = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    known += [("hex", *m.span()) for m in _HEX.finditer(text)]
    ahead = sorted((a, b) for _, a, b in known)
    place = reached = 0  # spans that begin before a string's end, and where the last of them ends
    for start, end, group, p in _tested(text):
        while place < len(ahead) and ahead[place][0] < end:
            reached = max(reached, ahead[place][1])
            place += 1
        if p >= cutoffs.get(group, 2.0) and reached <= start:
            known.append(("random", start, end))
    return sorted(known, key=lambda span: (span[1], KINDS.index(span[0])))


def random_cutoffs(docs: DataFrame, text_col: str, false_share: float) -> dict[tuple[str, int], float]:
    """The least p-value to accept, by encoding and length class.

    Counts p-values of all strings in the corpus in ``BINS`` bins.  The upper
    half holds random strings alone, nearly, so twice its count estimates how
    many there are; what a cut-off keeps beyond their share is ordinary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update((*group, min(int(p * BINS), BINS - 1)) for _, _, group, p in _tested(text or ""))
        rows = [(*key, n) for key, n in seen.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32(), pa.int64()))],
            names=["encoding", "length_class", "bin", "n"],
        )

    counted = docs.select(F.col(text_col)).mapInArrow(count, "encoding string, length_class int, bin int, n bigint")
    groups: dict[tuple[str, int], list[int]] = {}
    for row in counted.groupBy("encoding", "length_class", "bin").agg(F.sum("n").alias("n")).collect():  # at most 7 x 32 x BINS rows
        groups.setdefault((row["encoding"], row["length_class"]), [0] * BINS)[row["bin"]] = row["n"]
    return _cutoffs(groups, false_share)


def _cutoffs(groups: dict[tuple[str, int], list[int]], false_share: float) -> dict[tuple[str, int], float]:
    """A cut-off for each class from its own bins and, the fewer strings it
    has, from others' of similar length and encoding and from usual ones."""
    cutoffs = {}
    for group, own in groups.items():
        lean = max(0.0, 1 - sum(own) / ENOUGH)
        near = [0.0] * BINS
        for other, others in groups.items():
            if lean and other != group:
                weight = 0.25 ** (abs(other[1] - group[1]) + (other[0] != group[0]))
                near = [a + weight * n for a, n in zip(near, others, strict=True)]
        near_weight = min(1.0, USUAL / max(sum(near), 1e-9))
        bins = [n + lean * (near_weight * a + USUAL / 2 / BINS) for n, a in zip(own, near, strict=True)]
        bins[0] += lean * USUAL / 2  # ordinary strings
        random = 2 * sum(bins[BINS // 2 :])
        for low in range(BINS // 2 + 1):
            kept = sum(bins[low:])
            if kept and 1 - random * (1 - low / BINS) / kept <= false_share:
                cutoffs[group] = low / BINS
                break
    return cutoffs


def _tested(text: str) -> Iterator[tuple[int, int, tuple[str, int], float]]:
    """(start, end, (encoding, length class), p-value) of strings of one
    encoding that mix letters and digits."""
    for match in _STRING.finditer(text):
        value = match[0]
        if not (_HAS_DIGIT.search(value) and _HAS_LETTER.search(value)):
            continue
        letters = set(value)
        encoding = next((name for name, own in _SETS.items() if letters <= own), None)
        if encoding:
            yield match.start(), match.end(), (encoding, int(2 * math.log2(len(value)))), randomness(value, encoding)


def randomness(value: str, encoding: str) -> float:
    """Joint p-value of the three tests, for the hypothesis that it is random."""
    places, size, n = _PLACES[encoding], len(ALPHABETS[encoding]), len(value)
    digits = [places[c] for c in value]
    cells = 5 if n < 64 else 9
    counts, widths = [0] * cells, [0] * cells
    for place in range(size):
        widths[place * cells // size] += 1
    for digit in digits:
        counts[digit * cells // size] += 1
    uniform = _upper_tail(sum((c - n * w / size) ** 2 / (n * w / size) for c, w in zip(counts, widths, strict=True)), cells - 1)
    above = [digit >= size / 2 for digit in digits]
    high = sum(above)
    low = n - high
    runs = 1 + sum(a != b for a, b in zip(above, above[1:]))
    if high and low:
        expected = 1 + 2 * high * low / n
        spread = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
        switching = _two_sided((runs - expected) / math.sqrt(spread))
    else:
        switching = 2.0 ** (1 - n)
    mean = sum(digits) / n
    off = [digit - mean for digit in digits]
    total = sum(x * x for x in off)
    serial = _two_sided((sum(a * b for a, b in zip(off, off[1:])) / total + 1 / n) * math.sqrt(n)) if total else 0.0
    return _upper_tail(-2 * sum(math.log(max(p, 1e-300)) for p in (uniform, switching, serial)), 6)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _upper_tail(x: float, freedom: int) -> float:
    """P(chi-squared > x) for an even number of degrees of freedom."""
    term = total = math.exp(-x / 2)
    for i in range(1, freedom // 2):
        term *= x / 2 / i
        total += term
    return min(total, 1.0)
