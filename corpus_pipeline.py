"""From raw documents to token ids for training, in five stages.

Documents of low quality go; of each group of near duplicates one stays; secrets
are blacked out; sources are mixed to their target weights, which drops some
documents and repeats others; what is left is encoded. Each stage's result is
written to the folder that the cluster shares, and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termica.llm import bpe, jaccard, mixing, quality, secrets
from termica.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from termica.operators.sizing import join_few
from termica.session import run_dir
from termica.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject."""
    views = quality.train(docs, read_table(spark, root, "labels"))
    return quality.score_quality(docs, views).where("quality_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by 80 % of their five-word shingles."""
    groups = jaccard.jaccard_components(docs, words=5, percent=80)
    copies = groups.where("component_id != doc_id").select("doc_id").checkpoint()
    return join_few(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def black_out_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secrets.scan_history(docs, run_dir(spark, "secret-ledger"), path="doc_id").where(F.size("findings") > 0)
    found = found.select(F.col("blob_id").alias("_blob"), F.col("findings").alias("_found")).dropDuplicates(["_blob"])
    marked = join_few(docs.withColumn("_blob", F.unhex(F.sha2("text", 256))), found.checkpoint(), "_blob", "left")
    marked = marked.withColumn("text", secrets.redact("text", "_found"))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, or up to three times."""
    weights = mixing.repeating_weights(docs, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(docs, weights, size=mixing.word_count("text"))
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("col")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, lang, source, token_ids`` of each row."""
    return bpe.encode_texts(docs, tokenizer_file(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", black_out_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` after all stages."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
