"""Prepares a text corpus for training: rules, duplicates, mixture, tokens.

Every stage takes (spark, docs, folder) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.llm import bpe, lines, mixing, quality, simhash
from tickweave.llm.queries import tokenizer_file
from tickweave.llm.tables import Scratch, read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return lines.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mixture, beside its id, language and source."""
    encoded = bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("row.doc_id", "row.lang", "row.source", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("source mixture", mixture),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes its result before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
