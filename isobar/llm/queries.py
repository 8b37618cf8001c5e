"""The corpus operators applied to the ``documents`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document,
with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import (
    exact_duplicates,
    fingerprints,
    language_model,
    manifest,
    mixing,
    ngram_join,
    quality,
    secret_scan,
    sharding,
    simhash,
    spelling,
    tokenization,
    toxicity,
)
from isobar.llm.text import read_documents, remainder


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels to learn from: those of documents that are not held out."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~toxicity.held_out())


def _sha256(text: Column | str) -> Column:
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones that are not held out, with its nearest examples."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.toxicity(docs, toxicity.fit(docs, _labels(spark, data_dir), "toxic"))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by word counts and by the n-gram model; one seventh is held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    scored = language_model.language_scores(docs.withColumn("key", F.col("doc_id")), ~held_out)
    scored = scored.withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of near equal bytes."""
    placed = sharding.balanced_shards(read_documents(spark, data_dir), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for a weighted mix of domains, languages and sources, in up to two epochs."""
    chosen = mixing.mix_sources(read_documents(spark, data_dir), epochs=2)
    return chosen.select("doc.doc_id", "domain", "doc.lang", "doc.source", "epoch", "tokens", "budget")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id it is linked to."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, a digest of the known formats, and all spans."""
    docs = read_documents(spark, data_dir)
    found = secret_scan.scan_secrets(docs, secret_scan.identifier_dictionary(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", _sha256("base_spans").alias("base_sha256"), "spans", "n_novel")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by weighted rules, learnt from labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    scored = quality.quality(docs, quality.fit(docs, _labels(spark, data_dir), "quality"))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, the number of copies, and a digest."""
    return exact_duplicates.exact_duplicates(read_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of both results.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = tokenization.decode(tokenization.encode(read_documents(spark, data_dir), folder), folder)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256("text").alias("decoded_sha256"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's phrase fingerprint against that of an edited version and of the next document."""
    made = fingerprints.fingerprint_stability(read_documents(spark, data_dir))
    return made.select("doc_id", "n_chars", _sha256("edited_text").alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word with its near words and the form most people write.

    One word in 31 loses a letter first, so that the result can be held against known slips.
    """
    return spelling.spelling_variants(spelling.vocabulary(read_documents(spark, data_dir), slip_one_in=31))


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id it reaches over links of nine tenths shared three-word shingles."""
    return ngram_join.ngram_components(read_documents(spark, data_dir))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the dataset's manifest, and whether it still leads to the root.

    For a fifth of the documents the text is taken as received in lower case, which the root must expose.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    proven = manifest.manifest(read_documents(spark, data_dir), {"text": changed})
    proof = _sha256(manifest.siblings(F.col("path"))).alias("proof_sha256")
    return proven.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
