"""Jobs over the Parquet tables of a folder: each applies one operator to a whole table and reports per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.llm.embedding_dedup import link_vectors
from entree.llm.license_scan import find_licenses
from entree.llm.line_dedup import remove_shared_lines
from entree.llm.ngram_join import similar_documents
from entree.llm.packing import pack_documents
from entree.llm.quality_rules import judge_quality
from entree.llm.shared import written
from entree.llm.source_divergence import source_divergence
from entree.llm.source_mix import mix_sources, taken_words
from entree.llm.state_language_model import score_texts
from entree.llm.token_counts import count_tokens
from entree.llm.token_files import read_token_files, write_token_files
from entree.llm.toxicity import toxicity_of_documents
from entree.llm.vector_codes import codebooks_digest, compress_vectors


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per document, how many went because other documents hold them, and the hash of what stays."""
    docs = remove_shared_lines(documents(spark, base_dir).select("doc_id", "text"), min_docs=5, min_chars=40)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition, symbol and length measures per document, whether it stays in the corpus, and the hash of its text then."""
    verdicts = judge_quality(documents(spark, base_dir).select("doc_id", "source", "text"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices per document, to keep text without a permissive licence apart."""
    found = find_licenses(documents(spark, base_dir))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.aggregate(exact, F.lit(0).cast("long"), lambda n, s: n + s["n_places"]).alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["last_word"])).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with the given source weights takes, repeats counted."""
    mix = mix_sources(documents(spark, base_dir))
    return mix.select("doc_id", "size", "source_size", "target", taken_words(F.col("pieces")).alias("taken"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    packed = pack_documents(documents(spark, base_dir), tokenizer, end_id=2, max_tokens=4096)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest is held out for evaluation."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = lambda doc_id: F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
    scored = toxicity_of_documents(documents(spark, base_dir), labels.where(~held_out("doc_id")), threshold=0.7)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted, "spans")


def token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens per document, and which documents exceed a context of 4096 tokens."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    counted = count_tokens(documents(spark, base_dir), model)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def token_file_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and report what a reader of the files finds."""
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    files = write_token_files(documents(spark, base_dir), tokenizer, end_id=0)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of each document among all that share most of their four-word runs."""
    return similar_documents(documents(spark, base_dir), words=4, percent=85)


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links of every vector, and the one vector of each group that stays."""
    linked = link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), similarity=0.9)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def divergent_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that mark each source."""
    return source_divergence(documents(spark, base_dir), min_docs=10, top_terms=10)


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A four-byte code for every vector, with its error and that of all vectors of its label."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors, n_parts=4, n_entries=256, rounds=4)
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e).alias("error")
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code")
    coded = coded.select("vec_id", "label", code, error)
    labels = written(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    coded = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each text is to a language model that learns from six sevenths of them, beside plain word counts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(documents(spark, base_dir), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
