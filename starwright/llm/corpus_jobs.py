"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.byte_pairs import encoding_digests, read_rank_file
from starwright.llm.jaccard_join import similar_documents
from starwright.llm.language_id import identify_languages
from starwright.llm.language_model import score_documents
from starwright.llm.license_scan import scan_licenses
from starwright.llm.mixing import mix_documents
from starwright.llm.neighbours import nearest_vectors
from starwright.llm.page_text import extract_text, train_labeller
from starwright.llm.quality_rules import judge_documents
from starwright.llm.vector_duplicates import link_vectors

#: Wanted shares of all tokens, by what the labels say about a document.
DOMAIN_TARGETS = {"good": 0.98, "poor": 0.02, "toxic": 0.0}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def byte_pair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), read_rank_file())


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, train_labeller(pages))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that poor and toxic text falls to its wanted share."""
    labels = label_domains(read_table(spark, tables_dir, "labels"))
    return mix_documents(read_table(spark, tables_dir, "documents"), labels, DOMAIN_TARGETS)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-unigram and attention-model scores of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_rank_file())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is good enough to keep."""
    return judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
