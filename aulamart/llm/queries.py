"""The operators of this package applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm.embedding_dedup import link_vectors
from aulamart.llm.language_id import fit_language_filters, identify_languages
from aulamart.llm.language_model import score_texts
from aulamart.llm.phrases import mine_phrases
from aulamart.llm.quality_rules import apply_quality_rules
from aulamart.llm.retrieval_packing import pack_documents
from aulamart.llm.shingle_join import join_shingles
from aulamart.llm.source_mixing import plan_mix, take_documents
from aulamart.llm.token_files import read_token_index, write_token_files
from aulamart.llm.top_scores import top_scores
from aulamart.llm.toxicity import fit_severity, grade_toxicity
from aulamart.llm.vector_clusters import cluster_vectors
from aulamart.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """A document's fold from 0 to n - 1; one without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def tokenizer_file() -> str:
    """The byte-level tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return join_shingles(_table(spark, tables_dir, "documents"), width=4, percent=85)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files, and each one's place and checksum read back from them."""
    folder = scratch_path(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_file(), end_id=0)
    return read_token_index(spark, folder)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed beside their lexical neighbours into sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), window=2048, end_id=1)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two folds of three."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    filters = fit_language_filters(documents.where("NOT held_out"))
    found = identify_languages(documents.select("doc_id", "held_out", "text"), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity and the grade of toxicity of every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_severity(documents, _table(spark, tables_dir, "labels"))
    return grade_toxicity(documents, model).select("doc_id", "severity", "grade", "is_toxic")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources with weights 5, 2 and 1."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = take_documents(documents, plan_mix(documents))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with cutoffs that spare good documents of each language."""
    return apply_quality_rules(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of at least 0.98."""
    return link_vectors(_table(spark, tables_dir, "embeddings"), least=0.98)


def document_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document by a language model of four folds of five."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, documents.where(_fold(5) != 1))
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), *counts, "base_score", "score")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's nearest of 40 centroids after five rounds, with squared distances in steps of 1/256."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"), n_clusters=40, rounds=5, dimensions=64, scale=256, seed=2)


def bound_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words of each language whose words are bound most closely."""
    return mine_phrases(_table(spark, tables_dir, "documents"), least=30, longest=4, top=2000, covered=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products with other vectors, for each hundredth vec_id."""
    return top_scores(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
