"""The text and vector jobs over a folder of tables, with production settings.

Each takes the session and the folder that holds `documents`, `labels` and
`embeddings`, works on the whole table and returns a table of results keyed by
`doc_id` or `vec_id`.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import byte_bpe, learned_partitions, line_templates, maxscore, packing, quality, secrets, simhash, suffix_tree, token_files
from rentscope.llm.encode import tokenizer_file
from rentscope.session import work_dir

#: Id that ends each document in token files and packed sequences.
END_ID = 2


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A stable fold of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids with their boundaries, read them back and
    return each document's place, length and checksum."""
    path = f"{work_dir(spark, 'token_files', fresh=True)}/tokens"
    token_files.write_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID, path)
    found = token_files.read_documents(spark, path, digest=zlib.crc32)
    return found.withColumnRenamed("digest", "ids_crc32")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, 4096, digest=zlib.crc32)
    return pieces.select("doc_id", "start", "length", F.col("digest").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def suffix_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four folds of five."""
    scores = suffix_tree.score_documents(_table(spark, base_dir, "documents"), fold(5) != 1)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The classifier, fitted on two folds of three."""
    return quality.fit(docs, labels.where(fold(3) != 1))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = _table(spark, base_dir, "documents")
    scores = quality.score_documents(docs, quality_model(docs, _table(spark, base_dir, "labels")))
    held_out = F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def top_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors with the highest integer inner product for every hundredth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return maxscore.top_k(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding", 10)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, and all spans."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["rank"] < len(secrets.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's ids and of what they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has as well."""
    return line_templates.drop_recurring_lines(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return learned_partitions.nearest(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding", 20)
