"""Jobs over the tables of one folder; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm import (
    chat, fingerprints, language, lexical_search, line_dedup, mixing, near_duplicates, neighbours, packing, secrets, substring_dedup, toxicity,
)
from scour.sources.tables import Tables


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return chat.rotate_perspectives(Tables(spark, tables_dir).conversations)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans, and a digest of the pattern spans."""
    found = secrets.find_secrets(Tables(spark, tables_dir).documents)
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        of_kind("novel").alias("n_novel"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    docs = Tables(spark, tables_dir).documents.select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    return language.identify_language(docs.drop("lang"), docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


#: Target weights of the training mix; sources of one language weigh the same, and so do unknown and further languages.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2, mixing.OTHERS: 0.1}}


def with_domain(docs: DataFrame) -> DataFrame:
    """The domain of a document is its form: long from 2,000 characters on, short below."""
    return docs.withColumn("domain", F.when(F.length("text") >= 2000, "long").otherwise("short"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources reach their target weights."""
    docs = with_domain(Tables(spark, tables_dir).documents)
    return mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, max_epochs=2, seed=17).select(
        "doc_id", *MIX_LEVELS, "n_tokens", "copies"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    found = fingerprints.fingerprint_with_edit(Tables(spark, tables_dir).documents)
    written = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.hex(h)), ".")
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("hashes")).alias("fingerprint"), written(F.col("edited_hashes")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents that every document belongs to."""
    return near_duplicates.near_duplicate_classes(Tables(spark, tables_dir).documents).select("doc_id", "class_id")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2,048 tokens."""
    packed = packing.pack_documents(Tables(spark, tables_dir).documents, read_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    return neighbours.nearest_neighbours(Tables(spark, tables_dir).embeddings, F.col("vec_id") % 100 == 0)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that occur, exactly or nearly, elsewhere before."""
    return line_dedup.dedup_lines(Tables(spark, tables_dir).documents).select("doc_id", "n_lines", "n_removed", "text")


def deduplicated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 20 words and more that occur earlier."""
    cut = substring_dedup.remove_repeated_spans(Tables(spark, tables_dir).documents)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


#: Labelled texts that the toxicity classifier learns from, about.
MOST_LABELS = 20_000


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    tables = Tables(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = tables.labels.where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    share = min(1.0, MOST_LABELS / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    docs = tables.documents.select("doc_id", "text")
    model = toxicity.fit_toxicity(docs.join(F.broadcast(labels), "doc_id"))  # MOST_LABELS bounds what is broadcast
    scored = toxicity.score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    tables = Tables(spark, tables_dir)
    found = lexical_search.search_documents(tables.documents, tables.benchmark, query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")
