"""From raw documents to packed training sequences: five stages, each stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.decontamination import contaminated_documents
from repopulse.llm.packing import pack_sequences
from repopulse.llm.personal_data import find_personal_data, redact
from repopulse.llm.quality import score_quality
from repopulse.llm.queries import table, wanted_labels
from repopulse.llm.similarity import similar_documents
from repopulse.llm.stored import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return score_quality(docs, wanted_labels(spark, sf_dir)).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least id."""
    groups = similar_documents(docs)
    first = stored(groups.where("doc_id = component_id OR doc_id IS NULL").groupBy("doc_id")
                   .agg(F.count("*").alias("_rows")), "first_documents")
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"])).drop(first["doc_id"])
    once = kept.where("_rows = 1").select(docs.columns)
    return once.union(kept.where("_rows > 1").select(docs.columns)
                      .dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = contaminated_documents(docs, table(spark, sf_dir, "benchmark")).where("contaminated")
    same = (docs["doc_id"].eqNullSafe(found["doc_id"])
            & (F.xxhash64(docs["text"]) == found["text_key"]))
    return docs.join(found, same, "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by what they are."""
    found = find_personal_data(docs)
    return found.withColumn("text", redact(F.col("text"), F.col("found"))).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
