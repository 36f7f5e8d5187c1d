import hashlib
import random
import re
import string
import time

import pytest
from plain import base_dir, table

from lendwise.llm import jobs
from lendwise.llm.secret_scan import _tested, find_secrets, mask_secrets, secret_spans

FORMS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def known(text: str) -> list[tuple]:
    spans = [(m.start(), i, kind, m.end()) for i, (kind, (form, fits)) in enumerate(FORMS.items()) for m in form.finditer(text) if fits(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_known_forms_of_a_table(spark, scale):
    expected = []
    for doc in table(scale, "documents"):
        spans = known(doc["text"] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(kind == own for own, _, _ in spans) for kind in FORMS]
        expected.append((doc["doc_id"] or 0, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    found = jobs.secret_spans(spark, base_dir(scale)).collect()
    assert sorted((r[0] or 0, *r[1:5]) for r in found) == sorted(expected)


def test_edges_of_known_forms(spark):
    # Made up for the test: none of these is a real credential.
    texts = [
        "PassWord = 'abc' token:abcdef", "token=token=abcdef", "api-key=abcdefg api_key : \"a/b+c=\"", "AKIAAKIA" + "B" * 12, "xAKIA" + "B" * 15, "f" * 23 + " " + "0" * 24,
        "secret=" + "a1" * 20, "é🙂 passwd=héllo1 apikey=hello1", "toKen=abcdef", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_secrets(docs).collect():
        spans = [(s["kind"], s["start"], s["end"]) for s in row["secrets"]]
        assert [s for s in spans if s[0] != "random"] == known(row["text"] or "")


def test_random_strings_are_found_among_ordinary_ones(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(300)]  # made up for the test
    plain = [f"some-long-path-{i}/of-words-in-a-row" for i in range(300)]
    rows = [(i, f"see {key} here", True) for i, key in enumerate(keys)] + [(300 + i, f"see {p} here", False) for i, p in enumerate(plain)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, kind boolean")).collect()
    assert sum(len(r["secrets"]) == 1 for r in found if r["kind"]) > 200
    assert sum(len(r["secrets"]) for r in found if not r["kind"]) < 30


def test_random_strings_of_rare_lengths_and_encodings_are_found(spark):
    rng = random.Random(5)
    alphabets = (string.ascii_lowercase + string.digits, string.ascii_letters + string.digits)
    keys = ["".join(rng.choices(letters, k=length)) for length in (20, 30, 41, 60, 83, 120, 170, 250, 350, 500, 700, 1000) for letters in alphabets]  # made up for the test
    docs = spark.createDataFrame([(i, f"see {key} here") for i, key in enumerate(keys)], "doc_id long, text string")
    assert sum(len(r["secrets"]) for r in find_secrets(docs).collect()) >= len(keys) - 2
    alone = [len(find_secrets(docs.where(f"doc_id = {i}")).first()["secrets"]) for i in range(6)]
    assert sum(alone) >= 5
    slug = spark.createDataFrame([(1, "see release-notes-of-the-year-2024 here")], "doc_id long, text string")
    assert find_secrets(slug.unionByName(docs)).where("doc_id = 1 AND text LIKE '%notes%'").first()["secrets"] == []


def test_masking(spark):
    docs = spark.createDataFrame([(1, "a token=abcdef0 b", 5), (2, None, 6), (3, "plain", 7)], "doc_id long, text string, secrets int")
    assert [tuple(r) for r in mask_secrets(docs).orderBy("doc_id").collect()] == [(1, "a [assign] b", 5), (2, None, 6), (3, "plain", 7)]
    assert mask_secrets(docs.limit(0)).collect() == []


def test_random_strings_among_very_many_others():
    """Made-up strings: every second one stands in an assignment, which claims it."""
    draw = random.Random(6)
    values = ["".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=32)) for _ in range(20_000)]
    text = " ".join(f"token={v}" if i % 2 else v for i, v in enumerate(values))
    groups = {group for _, _, group, _ in _tested(text)}
    start = time.process_time()
    spans = secret_spans(text, dict.fromkeys(groups, 0.0))
    assert time.process_time() - start < 20
    taken = [text[a:b] for kind, a, b in spans if kind == "random"]
    assert sum(kind == "assign" for kind, _, _ in spans) == 10_000
    assert len(taken) > 9_900 and set(taken) <= set(values[::2])
