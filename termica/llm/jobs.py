"""Corpus jobs over a folder of landed tables: each takes ``(spark, root)`` and reads whole tables.

``documents`` has ``doc_id, text, lang, source``; ``embeddings`` has ``vec_id,
embedding, label``; ``labels`` has ``doc_id, quality, toxic`` for some documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termica.llm import (
    bpe,
    cover_tree,
    jaccard,
    language_model,
    mixing,
    multi_index,
    packing,
    quality,
    secrets,
    sharding,
    toxicity,
)
from termica.session import run_dir
from termica.sources.tables import read_table

#: Sources weigh this much in turn.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
SHARDS = 40


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", *columns)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Check values of every document's BPE ids and of the text they decode to."""
    docs = _documents(spark, root, "text")
    encoded = bpe.encode_texts(docs, tokenizer or tokenizer_file(), decode=True, keep=["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that is as large as the corpus, sources weighing 1, 2, 3 in turn."""
    docs = _documents(spark, root, "source", mixing.word_count("text").alias("size"))
    weights = mixing.repeating_weights(docs, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(docs, weights, size=F.col("size"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def _spans(findings: Column) -> Column:
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned through a new blob ledger: counts by kind and their places."""
    docs = _documents(spark, root, "text")
    found = secrets.scan_history(docs, run_dir(spark, "secret-ledger"), path="doc_id")
    kinds = [r.kind for r in secrets.BASE_RULES]
    base = F.filter("findings", lambda f: f["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_spans(base), 256).alias("base_sha256"),
        _spans(F.col("findings")).alias("spans"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, read back from the shards that all documents were shuffled and written to.

    Shards differ by one row at most.
    """
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "shards")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    sharded = sharding.shuffle_to_shards(docs, SHARDS, size=size)
    sharding.write_shards(sharded, folder)
    return spark.read.schema(sharded.schema).parquet(folder).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a bigram model of six sevenths of them; the others are held out."""
    docs = _documents(spark, root, "text", language_model.in_part("doc_id", 7, 2).alias("held_out"))
    model = language_model.train(docs.where("not held_out"), run_dir(spark, "language-model"))
    scored = language_model.score_texts(docs, model, keep=["doc_id", "held_out"])
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 %, each named by its smallest document."""
    return jaccard.jaccard_components(_documents(spark, root, "text"), words=3, percent=90)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more; the smallest of each group is kept."""
    return cover_tree.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return multi_index.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a classifier that learns from four fifths of the labelled ones."""
    held_out = language_model.in_part("doc_id", 5, 0)
    docs = _documents(spark, root, "text", held_out.alias("held_out"))
    network = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, network, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", toxicity.is_toxic("score").cast("int"))


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    docs = _documents(spark, root, "text", "source", "lang")
    views = quality.train(docs, read_table(spark, root, "labels"))
    return quality.score_quality(docs, views).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep")
    )


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The CRC-32 of each piece's ids, as little-endian 32-bit numbers, in their place."""
    for batch in batches:
        tokens = batch.column("token_ids")
        ids = tokens.flatten().to_numpy().astype("<u4").view(np.uint8).data
        ends = np.append(0, np.cumsum(tokens.value_lengths().to_numpy())) * 4
        sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())
        names = ["ids_crc32" if c == "token_ids" else c for c in batch.schema.names]
        yield pa.RecordBatch.from_arrays([sums if c == "ids_crc32" else batch.column(c) for c in names], names)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(_documents(spark, root, "text"), tokenizer or tokenizer_file())
    order = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return packed.select(*order).mapInArrow(_id_checksums, schema)
