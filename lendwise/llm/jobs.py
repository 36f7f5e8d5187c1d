"""The operators applied to whole tables under a data folder.

Every job takes (spark, base_dir) and returns a row for each document, page,
vector or query, with digests in place of long outputs, so that results of two
runs or versions can be compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lendwise.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, int_arrays
from lendwise.llm.chat_format import format_chats, read_chats
from lendwise.llm.chat_repair import repair_chats
from lendwise.llm.language import fit_languages, label_languages
from lendwise.llm.merkle import folded_root, hash_of, merkle_proofs, row_hash, siblings
from lendwise.llm.near_texts import near_duplicates
from lendwise.llm.near_vectors import near_duplicate_vectors
from lendwise.llm.page_text import extract_main_text
from lendwise.llm.quality import fit_classifier, score_quality
from lendwise.llm.secret_scan import find_secrets
from lendwise.llm.source_mix import mix_sources
from lendwise.llm.token_files import read_token_files, write_token_files
from lendwise.llm.vector_search import top_inner_products
from lendwise.operators.joins import join_on_groups
from lendwise.session import new_output_dir
from lendwise.sources.tables import read_table


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """Digest of token ids as little-endian unsigned 32-bit integers."""
    return pa.array([None if own is None else hashlib.sha256(own.astype("<u4").tobytes()).hexdigest() for own in int_arrays(ids)], pa.string())


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of token ids as little-endian unsigned 32-bit integers."""
    return pa.array([None if own is None else zlib.crc32(own.astype("<u4").tobytes()) for own in int_arrays(ids)], pa.int64())


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, base_dir, "pages"), text_col="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files; where each lies, and its checksum."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they are."""
    docs = find_secrets(read_table(spark, base_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again."""
    bpe = ByteBpe()
    docs = encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), bpe=bpe)
    return docs.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(decode_ids(F.col("token_ids"), bpe), 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate documents by 3-word shingles at a similarity of 0.85."""
    return near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=85)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the chats and read them back: turns, learned text, length.

    Turns stream in order through running digests, so a conversation may be
    longer than memory.
    """
    said = read_chats(format_chats(turns)).select("conv_id", "turn", "role", "said.*", F.char_length("said.rendered").alias("length"))
    said = said.toDF("conv_id", "turn", "given_role", "role", "text", "learned", "rendered", "length").drop("rendered")
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "given_role", "text")
    counts = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(counts)])
    return ordered.select("conv_id", "role", "text", "learned", "length").mapInArrow(_running_digests, schema)


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per run of equal conversation ids, which may span batches."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    id_type, running, own = pa.null(), False, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], t) for i, t in enumerate([id_type, *types])], names=names)

    def finished() -> tuple:
        return own, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    for batch in batches:
        id_type, done = batch.schema.field(0).type, []
        for conv_id, role, text, learned, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not running or conv_id != own:
                if running:
                    done.append(finished())
                running, own, n_turns, loss_chars, formatted_chars = True, conv_id, 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode())
            formatted_chars += length
            if learned:
                loss_chars += len(learned)
                loss.update(learned.encode())
        yield rows(done)
    if running:
        yield rows([finished()])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality by its text and by what its site is like.

    Documents have no address, so a source's language stands in for its path."""
    docs = read_table(spark, base_dir, "documents")
    classifier = fit_classifier(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, classifier, "source", "lang").select("doc_id", "source", "lang", "quality.*")


def chat_repair_digests(turns: DataFrame, chats: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns``, its cheapest repair,
    and a digest of the repaired turns; a row for every ``conv_id`` of ``chats``,
    of which some may have no turns."""
    found, repaired = repair_chats(turns)
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])
    digests = repaired.select("conv_id", "role", "text").mapInArrow(_dialogue_digests, schema)
    known = join_on_groups(chats.select("conv_id").distinct(), join_on_groups(found, digests, ["conv_id"], "left"), ["conv_id"], "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return known.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def _dialogue_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of ``role:text`` lines per run of equal conversation ids."""
    id_type, digest, own = pa.null(), None, None

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], id_type), pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"])

    for batch in batches:
        id_type, done = batch.schema.field(0).type, []
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if digest is not None and conv_id == own:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((own, digest.hexdigest()))
                own, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield table(done)
    if digest is not None:
        yield table([(own, digest.hexdigest())])


def document_proofs(docs: DataFrame, seen_text: str = "text") -> DataFrame:
    """A manifest of ``docs``, and whether each document still belongs to it
    when its text is found to be that of column ``seen_text``."""
    def leaf(text: str):
        return row_hash("doc_id", "source", "lang", "n_chars", text)

    rows = docs.withColumn("seen_leaf", F.when(~F.col(seen_text).eqNullSafe(F.col("text")), leaf(seen_text)))
    proofs = merkle_proofs(rows, leaf("text"), "source", "doc_id", keep=["doc_id", "seen_leaf"])
    root = folded_root(F.coalesce("seen_leaf", "leaf"), "proof")
    found = proofs.select("doc_id", "leaf", "subroot", "root", hash_of(F.array_join(siblings("proof"), "")).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language by a model of the labelled documents outside a
    held-out quarter, which shows how well it does on texts it has not seen."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    found = label_languages(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
