"""From raw documents to token ids for language-model training.

``run(spark, data_dir)`` takes the ``documents`` table of a data folder through
the stages below, each on all that the one before it kept:

1. documents that resemble examples labelled toxic go;
2. of documents with equal text, one stays;
3. of near duplicates, one stays;
4. sources are mixed to target weights under a token budget;
5. the texts become token ids.

Each stage is written to the shared store and read back before the next one
starts, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from isobar.llm import exact_duplicates, mixing, simhash, tokenization, toxicity
from isobar.llm.text import read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3, learnt from the folder's labels and documents."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.fit(read_documents(spark, data_dir), labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_duplicates.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHashes of three-word shingles, two bits apart at most."""
    return simhash.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A weighted mix of domains, languages and sources; no document comes twice."""
    return mixing.mix_sources(docs, epochs=1).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and ``ids``, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenization.encode(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's rows."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
