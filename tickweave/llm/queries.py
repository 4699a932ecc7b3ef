"""Jobs over a folder of tables: one function of (spark, folder) for each operator on whole corpora."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import alignment, bpe, lines, licenses, mixing, passages, private_data, quality, simhash, token_store, vectors
from tickweave.llm.tables import Scratch, read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document as digests, and the digest of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=False)
    return encoded.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.group_near_duplicates(docs, keep_text=False).select("row.doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are cut out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.cut_repeated_passages(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat a line elsewhere."""
    docs = read_table(spark, folder, "documents")
    return lines.drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.col("kept").alias("text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or left out so that sources reach their share of the mixture."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("row.*", "copy_no", "position")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return vectors.group_near_vectors(read_table(spark, folder, "embeddings")).select(
        "row.vec_id", "n_links", "component_id", "kept")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    count = "cast(size(filter(base, x -> x.kind = {})) as bigint)"
    return private_data.find_private_data(docs).select(
        "row.doc_id", *[F.expr(count.format(i)).alias(f"n_{k}") for i, k in enumerate(private_data.KINDS[:4])],
        F.sha2(F.expr(private_data.joined_spans("base")), 256).alias("base_sha256"),
        F.expr(private_data.joined_spans("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License texts found in the documents, with their spans and how much of the template they cover."""
    return licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids and read every document back from the files."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = f"{Scratch(spark, 'tokens').root}/store"
    return token_store.read_token_store(
        token_store.write_token_store(docs, tokenizer_file("byte_bpe_50k.json"), path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it passes the rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs, keep_text=False).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their pairs are in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), with_groups=False).drop("groups")
