"""Token ids of whole texts in ORC files, and reading them back.

One file per range of document ids, documents in ascending order within it.
ORC stores ids and counts with run-length encoding, keeps minimum and maximum
ids per stripe and row group, and a Bloom filter on the document id, so a
lookup skips files, stripes and row groups, and stripes are read in parallel.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwise.llm.text_pieces import piece_starts

#: Memory for words met before, after which a worker starts afresh, and what an
#: entry takes besides its bytes.
CACHE_BYTES, ENTRY_BYTES = 256 << 20, 130
#: Bytes of texts encoded at a time, or one text if it is longer.
TEXT_BYTES = 8 << 20
#: Texts whose white space must be marked: it stands at their ends or in runs.
_TO_MARK = r"\x10|\A[\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}]\z|[\s\v\x{85}\p{Z}]{2}"
_WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_RUNS = re.compile(rf"\A{_WHITE}+|{_WHITE}{{2,}}|{_WHITE}\Z")
_ESCAPES = str.maketrans({" ": "\x10s", "\n": "\x10n"})


def _marked(text: str) -> str:
    """Put each run of white space into the word after it, where neither a space
    nor a line feed splits it."""
    return _RUNS.sub(lambda run: " \x10r" + run[0].translate(_ESCAPES), text.replace("\x10", "\x10e"))


def _unmarked(word: bytes) -> str:
    """A word with the white space before it, as it stood in the text."""
    spaced = word if word[:1] == b"\n" else b" " + word
    return spaced.decode().replace(" \x10r", "").replace("\x10s", " ").replace("\x10n", "\n").replace("\x10e", "\x10")


def _byte_letters() -> np.ndarray:
    """The visible character that stands for each byte in the vocabulary:
    itself where it has a shape in Latin-1, else the next one from 256 on."""
    letters = np.arange(256, dtype="<u2")
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    letters[hidden] = 256 + np.arange(len(hidden))
    return letters


_BYTE_LETTERS = _byte_letters()
ORC_OPTIONS = {
    "compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds(dict):
    """Token ids by word, so that a word met before costs one lookup.

    For byte-level BPE, white space after a solid character always starts a new
    piece, so a word can be encoded apart, with the white space before it.  A
    key is a word that follows a single space, or a line feed and the word
    after it; other white space is marked in it.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.held = 0  # bytes

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, as the tokenizer gives them for the whole, and ``end_id``."""
        to_mark = pc.match_substring_regex(texts, _TO_MARK)
        if pc.any(to_mark).as_py():
            texts = pc.replace_with_mask(texts, to_mark, pa.array(map(_marked, texts.filter(to_mark).to_pylist()), texts.type))
        # Each distinct word is looked up once, and its ids put in its places.
        split = pc.split_pattern(pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), ""), " ")
        coded = split.flatten().dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.binary()))
        ids = self._look_up(pc.binary_join(distinct, b" ")[0].as_py().split(b" "))
        offsets = (np.cumsum([0, *map(len, ids)]) // 4).astype(np.int32)
        placed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4"))).take(coded.indices)
        bounds = placed.offsets.to_numpy()[split.offsets.to_numpy()]
        # The line feed put before each text makes room for the end of the one before it.
        values = np.append(placed.values.to_numpy()[1:], np.int32(end_id))
        values[bounds[1:] - 1] = end_id
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self.get, words))
        missing = []
        for i, ids in enumerate(found):
            if ids is None and (b"\x10" in words[i] or words[i] == b"\n"):
                own = self.tokenizer.encode(_unmarked(words[i]), add_special_tokens=False).ids
                found[i] = np.array(own, "<u4").tobytes()
                self._keep([words[i]], [found[i]])
            elif ids is None:
                missing.append(i)
        for start in range(0, len(missing), 4096):
            places = missing[start : start + 4096]
            new = [words[i] for i in places]
            learned = self._learn(new)
            for i, ids in zip(places, learned, strict=True):
                found[i] = ids
            self._keep(new, learned)
        return found

    def _keep(self, words: list[bytes], ids: list[bytes]) -> None:
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        self.update(zip(words, ids, strict=True))
        self.held += sum(map(len, words)) + sum(map(len, ids)) + ENTRY_BYTES * len(words)

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Split words together, each after its space or line feed, and encode
        every distinct piece by the tokenizer's model."""
        spaced = [word if word[:1] == b"\n" else b" " + word for word in words]
        data = b"".join(spaced)
        letters = _BYTE_LETTERS[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")
        starts = piece_starts(data.decode())
        pieces = [letters[start:end] for start, end in pairwise(starts.tolist())]
        ids = {piece: b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(piece)]) for piece in set(pieces)}
        packed = list(map(ids.__getitem__, pieces))
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, spaced)])).tolist()
        return [b"".join(packed[first:last]) for first, last in pairwise(bounds)]


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordIds:
    made = Tokenizer.from_str(tokenizer)
    made.encode_special_tokens = True  # their strings in a text are ordinary text
    return WordIds(made)


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write its ids, ``end_id`` appended, as ORC.

    Columns: ``doc_id``, ``token_ids``, ``n_tokens``, ``shard`` (the file's
    place in the order) and ``start_in_shard`` (tokens before the document in
    it).  A null text counts as empty.  Documents are in ascending order of
    id, nulls first; rows that share an id, in the order of their texts.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, start = _word_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES, prepend=-1)).tolist()
            for first, last in pairwise([*cuts, batch.num_rows]):
                part = batch.slice(first, last - first)
                ids = words.encode(part.column("text"), end_id)
                counts = pc.list_value_length(ids).to_numpy().astype(np.int64)
                ends = start + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(counts), pa.array(np.full(len(ids), shard, np.int32)), pa.array(ends - counts)],
                    names=["doc_id", "token_ids", "n_tokens", "shard", "start_in_shard"],
                )
                start = int(ends[-1])

    ordered = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(work, "doc_id bigint, token_ids array<int>, n_tokens bigint, shard int, start_in_shard bigint")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of every document in the files.

    ``start`` counts the ids of all documents before it in the whole order.
    """
    stored = spark.read.schema("doc_id bigint, token_ids array<int>, n_tokens bigint, shard int, start_in_shard bigint").orc(path)
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # a row per file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return stored.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("offset") + F.col("start_in_shard")).alias("start"), "n_tokens", "token_ids")
