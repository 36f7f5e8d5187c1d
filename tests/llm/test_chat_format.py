import hashlib

from plain import base_dir, table

from lendwise.llm.chat_format import CONTROLS, escape, format_chats, read_chats, unescape
from lendwise.llm.jobs import chat_digests
from lendwise.sources.tables import read_table


def test_whole_table_reads_back(spark):
    chats: dict = {}
    for row in sorted(table("sf0.01", "conversations"), key=lambda r: (r["conv_id"], r["turn"])):
        chats.setdefault(row["conv_id"], []).append((row["role"] or "", row["text"] or ""))
    found = chat_digests(read_table(spark, base_dir("sf0.01"), "conversations")).collect()
    assert len(found) == len(chats)
    for row in found:
        turns = chats[row["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_control_strings_in_texts(spark):
    # Made-up turns that hold control strings, escaped ones among them.
    texts = [*CONTROLS, *(escape(c) for c in CONTROLS), "".join(CONTROLS), "<\\\\s> [\\INST] \\", "", None]
    rows = [(1, i, "assistant" if i % 2 else "user", text, "x") for i, text in enumerate(texts)] + [(None, 0, None, "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, chat string")
    chats: dict = {}
    for row in read_chats(format_chats(turns)).orderBy("conv_id", "turn").collect():
        chats.setdefault(row["conv_id"], []).append(row["said"])
    assert [said["text"] for said in chats[1]] == [text or "" for text in texts]
    assert [said["learned"] for said in chats[1] if said["learned"] is not None] == [text or "" for text in texts[1::2]]
    rendered = "".join(said["rendered"] for said in chats[1])
    assert rendered.count("<|turn|>") == len(texts)
    assert "[INST]" not in rendered
    assert [(said["role"], said["text"]) for said in chats[None]] == [("", "no id")]


def test_no_row_holds_a_whole_conversation(spark):
    # Made-up turns: one very long conversation, and many turns without an id.
    said = [(conv_id, i, "assistant" if i % 2 else "user", f"turn {i}") for conv_id, n in ((4, 25_000), (None, 12_000), (5, 1)) for i in range(n)]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    formatted = format_chats(turns)
    assert formatted.count() == len(said)
    assert formatted.selectExpr("max(size(token_ids))").first()[0] < 20
    found = {row["conv_id"]: row for row in chat_digests(turns).collect()}
    assert {conv_id: row["n_turns"] for conv_id, row in found.items()} == {4: 25_000, None: 12_000, 5: 1}
    for conv_id, row in found.items():
        own = [(role, text) for i, _, role, text in said if i == conv_id]
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256("".join(text for role, text in own if role == "assistant").encode()).hexdigest()


def test_escapes_are_reversible():
    for control in CONTROLS:
        for text in (control, escape(control), escape(escape(control)), f"{control[:2]}{control}"):
            assert control not in escape(text)
            assert unescape(escape(text)) == text


def test_odd_rows_and_empty_table(spark):
    turns = read_table(spark, base_dir("odd"), "conversations")
    assert chat_digests(turns).count() == turns.select("conv_id").distinct().count()
    assert chat_digests(turns.limit(0)).collect() == []
