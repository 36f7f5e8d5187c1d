import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from plain import base_dir, table
from tokenizers import Tokenizer

from lendwise.llm import jobs, token_files
from lendwise.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from lendwise.llm.token_files import read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", " ", "\n\n", "  two  spaces ", "it's we're I'll 'S 'd'd 's", "a b  c　", "tab\tand\r\nfeed \n x", "x" * 3000, "é漢字🙂" * 400, "1234 5½ ²x",
    "<|endoftext|> is text", "' ' ''s !!'s", "áb ‍ ﻿", "\x00\x1c\x1d\x1f x", "ab" * 20_000, " " * 5000 + "end", "\n a\n  b \n\nc", "\u0085x ᠎y",
]


@pytest.fixture(scope="module")
def plain_bpe():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def plain_tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made.encode_special_tokens = True
    return made


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_ids_of_odd_texts(text, plain_bpe):
    bpe = ByteBpe()
    ids = bpe.encode(text)
    assert ids.tolist() == plain_bpe.encode_ordinary(text)
    assert bpe.decode(ids) == text.encode()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digests_of_a_table(spark, scale, plain_bpe):
    def row(doc):
        text = doc["text"] or ""
        ids = plain_bpe.encode_ordinary(text)
        return doc["doc_id"] or 0, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    found = jobs.token_digests(spark, base_dir(scale)).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in found) == sorted(map(row, table(scale, "documents")))


def test_columns_of_encoded_texts(spark):
    docs = spark.createDataFrame([(None, "x", 1), ("", "y", 2)], "text string, token_ids string, size int")
    coded = encode_texts(docs)
    assert [(r["token_ids"], r["size"]) for r in coded.collect()] == [([], 1), ([], 2)]
    assert [bytes(r[0]) for r in coded.select(decode_ids(coded["token_ids"])).collect()] == [b"", b""]


def test_token_files_of_a_table(spark, plain_tokenizer):
    start, expected = 0, []
    for doc in sorted(table("sf0.001", "documents"), key=lambda d: d["doc_id"]):
        ids = [*plain_tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in jobs.token_file_index(spark, base_dir("sf0.001")).orderBy("doc_id").collect()] == expected


def test_token_files_of_odd_texts(spark, scratch_dir, plain_tokenizer):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    write_token_files(docs.repartition(3), f"{scratch_dir}/tokens")
    stored = read_token_files(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect()
    assert [r["token_ids"][:-1] for r in stored] == [plain_tokenizer.encode(t or "", add_special_tokens=False).ids for t in [*TEXTS, None]]
    assert {r["token_ids"][-1] for r in stored} == {2}
    assert read_token_files(spark, f"{scratch_dir}/tokens").where("doc_id = 3").count() == 1


def test_empty_token_files(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/tokens")
    assert read_token_files(spark, f"{scratch_dir}/tokens").collect() == []


def test_each_distinct_word_is_looked_up_once(plain_tokenizer, monkeypatch):
    words, asked = token_files.WordIds(plain_tokenizer), []
    look_up = words._look_up
    monkeypatch.setattr(words, "_look_up", lambda distinct: asked.extend(distinct) or look_up(distinct))
    text = "one two\nthree two one two"
    ids = [*plain_tokenizer.encode(text, add_special_tokens=False).ids, 7]
    assert words.encode(pa.array([text] * 50), 7).to_pylist() == [ids] * 50
    assert sorted(asked) == [b"\none", b"\nthree", b"one", b"two"]


@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_ids_of_texts_with_any_white_space(plain_tokenizer, monkeypatch, cache_bytes):
    monkeypatch.setattr(token_files, "CACHE_BYTES", cache_bytes)
    draw, words = random.Random(5), token_files.WordIds(plain_tokenizer)
    parts = [*" " * 12, *"\n\n\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "\u180e", "\u2003", "\u2028", "\u3000", "\x00", "\x10", "\x10r", *"aaaabbsneé漢🙂12½.,!'", "'s", "'ll", "the", "word"]
    for size in (3, 8, 30):
        texts = ["".join(draw.choices(parts, k=draw.randrange(size))) for _ in range(1500)]
        expected = [[*coded.ids, 2] for coded in plain_tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert words.encode(pa.array(texts), 2).to_pylist() == expected
