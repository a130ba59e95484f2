"""One job per operator, over the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``.

Every job takes a session and the folder of the tables, runs its operator over the
whole table and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_insights.llm import (
    centroids,
    class_model,
    line_groups,
    mixing,
    quality,
    secret_ledger,
    shingle_join,
    spelling,
    template_match,
    token_files,
    toxicity,
    vector_search,
)
from catalog_insights.llm.workspace import fresh_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _share_of(n: int) -> Column:
    """A stable number from 0 to n - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones: a row for each document and item."""
    documents, benchmark = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return template_match.benchmark_matches(documents, benchmark).drop("row_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id of its near-duplicate group."""
    return shingle_join.near_duplicates(_table(spark, tables_dir, "documents")).drop("row_key", "group_key")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality, learned from two thirds of the labelled documents."""
    summaries = quality.summarised(_table(spark, tables_dir, "documents"))
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(_share_of(3) == 1, F.lit(False))
    scores = quality.score(summaries, quality.fit(summaries, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labelled documents."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.coalesce(_share_of(5) == 0, F.lit(False))
    scores = toxicity.score(documents, toxicity.fit(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a class bigram model of nine tenths of the documents."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_share_of(10) == 0, F.lit(False))
    return class_model.class_scores(documents, held_out, F.coalesce(_share_of(10) != 0, F.lit(False)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's size and target in words, and the words that the mix takes of it."""
    mix = mixing.copies(_table(spark, tables_dir, "documents"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and writes all documents, and reads the files back: each document's place, length and checksum."""
    folder = fresh_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer)
    return token_files.checksums(spark, folder)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number and the places of secrets in it, by a first scan of all blobs."""
    documents = _table(spark, tables_dir, "documents")
    ledger = secret_ledger.scan(documents, secret_ledger.empty_ledger(spark))
    found = secret_ledger.findings(documents, ledger)
    joined = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(rule.kind) for rule in secret_ledger.RULES),
        F.sha2(joined.cast("binary"), 256).alias("base_sha256"), joined.alias("spans"),
    )


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat others, and their line numbers."""
    return line_groups.without_repeated_lines(_table(spark, tables_dir, "documents")).select("doc.doc_id", "text", "dropped")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its cluster of 40, its squared distance from the centroid, and the clusters' sums of these."""
    seed = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return centroids.clustered(_table(spark, tables_dir, "embeddings"), seed)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent long words of all documents with their nearest spellings.

    About one word in 31, by a checksum of document and word, loses a letter first, as misspelled words do.
    """
    runs = spelling.letter_runs(_table(spark, tables_dir, "documents"))
    h = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run").cast("binary"))
    at = (h % F.char_length("run")).cast("int")
    shortened = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    return spelling.variants(runs.select(F.when(h % 31 == 0, shortened).otherwise(F.col("run")).alias("word")))
