"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, written
as Parquet and read back as the next stage's documents. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import contamination, lines, packing, queries, simhash, toxicity
from anemo.llm.store import written


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, beside its id and text: operators may then add columns of any name."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, unchanged."""
    scored = toxicity.score_toxicity(_whole(docs), queries.toxicity_model(spark, folder, docs))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier document holds; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(_whole(docs))
    changed = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return kept.select(changed.alias("document")).select("document.*").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    later = (simhash.near_copies(docs.select("doc_id", "text")).where("component_id <> doc_id")
             .select(F.col("doc_id").alias("_later")).distinct())
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.without_benchmark_passages(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; the last stage's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
