"""Ready-made jobs over a folder of tables: each applies one operator to its whole table.

Every job takes (spark, folder) and returns one row per document, page or piece,
with digests in place of texts so that results are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import import_on_workers, work_dir
from ..sources.tables import table_path
from . import archive, contamination, lines, packing, quality, resampling, secrets, shards, simhash, toxicity, urls

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    import_on_workers(spark)
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The model that the labels outside the held-out quarter teach."""
    labels = read_table(spark, folder, "labels")
    return toxicity.learn(docs, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, and whether that is enough to call it so."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_terms")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages of ten words, and the items they come from."""
    found = contamination.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    hit = found.select("doc_id", "n_words", contamination.covered_words(F.col("matches")).alias("n_hit"), items.alias("items"))
    return hit.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash and the smallest document reachable over near fingerprints."""
    groups = simhash.near_copies(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as copies of an earlier document's, and the digest of what stays."""
    kept = lines.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens' place in the document and in a training sequence."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: what a content-addressed archive of all pages says of its record when read back."""
    archive_folder = work_dir(spark, "page-archive")
    archive.store_pages(read_table(spark, folder, "pages"), archive_folder)
    return archive.read_records(spark, archive_folder).drop("header", "payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text measures, two hard limits, and whether the voting rules would keep it."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURES, failed.alias("base_failed"),
                         (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def byte_balanced_shards(spark: SparkSession, folder: str, shards_wanted: int = 8) -> DataFrame:
    """Per document: its shard of eight with nearly equal bytes, and its place there."""
    text = F.coalesce("text", F.lit(""))
    # Taken before the exchange, so that the texts themselves stay where they are.
    docs = read_table(spark, folder, "documents").withColumns(
        {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)})
    return shards.shard_by_bytes(docs, shards_wanted).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


# Host, path beginning, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits best, and whether it or a blocked alias keeps the page out."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_pages(read_table(spark, folder, "pages"), rules)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and digest of sure secrets, and all spans with the weak parts they lend weight to."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    counts = [secrets.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in secrets.SURE]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(F.col("base")), 256).alias("base_sha256"),
                        secrets.span_text(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much its words are those of the benchmark, and its place if it is among the tenth drawn by that."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
