"""Ready-made jobs over the tables documents, benchmark and labels of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.decontamination import contaminated_documents
from repopulse.llm.language_model import score_texts
from repopulse.llm.licenses import scan_licenses
from repopulse.llm.packing import pack_sequences
from repopulse.llm.personal_data import PATTERNS, find_personal_data
from repopulse.llm.quality import score_quality
from repopulse.llm.rules import judge_documents
from repopulse.llm.sharding import shard_documents
from repopulse.llm.similarity import similar_documents
from repopulse.llm.token_files import read_token_files, write_token_files
from repopulse.llm.tokens import prefix_token_counts
from repopulse.session import run_folder

MODEL_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def wanted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label): 1 for documents of good quality that are not toxic, else 0."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return (table(spark, data_dir, "labels").where("quality IS NOT NULL AND doc_id IS NOT NULL")
            .select("doc_id", good.cast("int").alias("label")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that stand in ten-word passages of benchmark items."""
    found = contaminated_documents(table(spark, data_dir, "documents"),
                                   table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the chance that it is worth keeping."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return score_quality(docs, wanted_labels(spark, data_dir)).select("doc_id", "score", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and places of personal data and secrets."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"].isin(*PATTERNS))

    def count(kind: str) -> Column:
        spans = F.filter("found", lambda x: x["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in PATTERNS],
                        F.sha2(line(base), 256).alias("base_sha256"),
                        line(F.col("found")).alias("spans"),
                        F.size("found").cast("bigint").alias("n_spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its shard of at most 64 MB of text."""
    return shard_documents(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return pack_sequences(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group by word trigrams of Jaccard similarity 0.9 or more."""
    return similar_documents(table(spark, data_dir, "documents"), shingle=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability; a seventh of the documents is not learned from."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(table(spark, data_dir, "documents"), learn).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and tokens and whether it exceeds a window of 1024 tokens."""
    return prefix_token_counts(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MODEL_TOKENS).alias("over_limit"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, rule counts and a verdict that takes its host into account."""
    return judge_documents(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licenses that it names."""
    return scan_licenses(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files in the order of their ids; read them back."""
    path = run_folder(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))
