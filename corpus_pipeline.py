"""From crawled documents to token files for training, in five stages.

Each stage gets what the one before it kept, as a table, and applies one operator of
``coursepulse.llm`` to all of it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import contamination, language, mixing, near_duplicates, token_files
from coursepulse.session import cut_lineage, scratch_path


#: Words that a Python worker remembers while it encodes: few, since the executors' own memory
#: is well filled after the stages before.
WORKER_WORDS = 200_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter.

    Without any labelled text no language can be told, which is an error unless there are
    no documents at all.
    """
    model = language.train(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a language label and words to learn from")
    found = language.language_of(model, F.col("text"))["lang_pred"]
    return docs.where(found != language.UNDETERMINED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark, except those too short to tell a leak."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                                       least_words=contamination.MIN_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share, repeating scarce ones, in training order."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in training order; return each document's place in them."""
    path = scratch_path(spark, "training-tokens")
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    place = F.struct(number.alias("part"), "_metadata.file_name", "_metadata.row_index", "doc_id")
    token_files.write_token_files(
        docs.select(place.alias("place"), "text"), path,
        os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), key="place",
        memory_words=WORKER_WORDS)
    return token_files.read_token_files(spark, path).select(
        "key.doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
