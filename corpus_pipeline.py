"""Prepare a training corpus: filter, deduplicate, mix and encode the documents of a folder of tables.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with all their
columns.  ``run`` writes every stage's result to the shared checkpoint folder and reads it again for
the next one, so a lost executor costs at most one stage's tasks; then it deletes the result before.  Documents are told apart by doc_id;
rows without one don't pass the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.byte_pairs import encode_documents, read_rank_file
from starwright.llm.corpus_jobs import DOMAIN_TARGETS, label_domains, read_table
from starwright.llm.jaccard_join import similar_documents
from starwright.llm.language_id import UNKNOWN, predict_languages, train_tagger
from starwright.llm.mixing import mix_documents
from starwright.llm.quality_rules import judge_documents
from starwright.llm.storage import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = judge_documents(docs, read_table(spark, tables_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised, and isn't plainly another than the one they claim."""
    found = predict_languages(docs, train_tagger(docs))
    known = found.where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("known_id"), "lang_pred", "score")
    wrong = (F.col("lang") != F.col("lang_pred")) & (F.col("score") > 0.9)
    return docs.join(known, (F.col("doc_id") == F.col("known_id")) & ~F.coalesce(wrong, F.lit(False)), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are near duplicates of each other, the one with the smallest doc_id."""
    groups = similar_documents(docs, width=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them."""
    labels = label_domains(read_table(spark, tables_dir, "labels"))
    copies = (mix_documents(docs, labels, DOMAIN_TARGETS).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .where("copies > 0"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("time")
    return docs.join(copies, "doc_id").select(*docs.columns, times).drop("time")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_documents(docs, read_rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    scratch, docs = Scratch(spark), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        before, docs = docs, scratch.save(stage(spark, docs, tables_dir))
        if number:
            scratch.drop(before)
    return docs
