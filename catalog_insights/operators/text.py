"""Title tokens, learned word vectors and title similarity.

Word vectors come from ``pyspark.ml.feature.Word2Vec``: the vocabulary (words
seen at least ``min_count`` times) is gathered on the driver by Spark's
estimator and broadcast to score titles, so it grows with the number of
frequent words, not with the number of products.  Nearest-neighbour searches
send only the query vector (a fixed handful of numbers) to the executors and
rank candidates with a distributed top-k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.functions import products as P

VECTOR_SIZE = 16
MIN_COUNT = 100
TRAIN_PARTITIONS = 4
SEED = 102
QUERY_WORDS = ("the", "with", "set")


def title_tokens(products: DataFrame) -> DataFrame:
    """(asin, titleArray): lower-cased title split at single spaces; NULL title gives NULL."""
    return products.select("asin", P.title_tokens("title").alias("titleArray"))


def processed_products(products: DataFrame) -> DataFrame:
    """Products with a top category; NULL titles read as 'unknown', then tokenised."""
    title = F.coalesce(F.col("title"), F.lit("unknown"))
    return products.select(
        "asin",
        title.alias("title"),
        P.top_category("categories").alias("category"),
        P.title_tokens(title).alias("titleArray"),
    ).where(F.col("category").isNotNull())


def title_vocabulary(processed: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, occurrences) for tokens seen at least ``min_count`` times, empty token included."""
    return (
        processed.select(F.explode("titleArray").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
    )


@dataclass
class TitleVectors:
    """A fitted word-vector model, or ``None`` when no word reaches the minimum count."""

    model: Word2VecModel | None
    vocabulary_size: int
    vector_size: int = VECTOR_SIZE

    def word_vectors(self, spark) -> DataFrame:
        """(word, vector array<double>) for every vocabulary word."""
        if self.model is None:
            return spark.createDataFrame([], "word string, vector array<double>")
        return self.model.getVectors().select("word", vector_to_array("vector").alias("vector"))

    def transform(self, processed: DataFrame) -> DataFrame:
        """(asin, titleArray, titleVector): mean of known token vectors over all tokens."""
        if self.model is None:
            zeros = F.array_repeat(F.lit(0.0), self.vector_size)
            return processed.select("asin", "titleArray", zeros.alias("titleVector"))
        scored = self.model.transform(processed.select("asin", "titleArray"))
        return scored.select("asin", "titleArray", vector_to_array("titleVector").alias("titleVector"))


def fit_title_vectors(
    processed: DataFrame,
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_COUNT,
    partitions: int = TRAIN_PARTITIONS,
    seed: int = SEED,
) -> TitleVectors:
    """Learn word vectors from ``titleArray``; an empty vocabulary yields zero vectors."""
    vocabulary_size = title_vocabulary(processed, min_count).count()
    if vocabulary_size == 0:
        return TitleVectors(None, 0, vector_size)
    estimator = Word2Vec(
        vectorSize=vector_size,
        minCount=min_count,
        numPartitions=partitions,
        seed=seed,
        inputCol="titleArray",
        outputCol="titleVector",
    )
    model = estimator.fit(processed.select("titleArray"))
    return TitleVectors(model, vocabulary_size, vector_size)


def cosine(vec: Column, query: list[float]) -> Column:
    """Cosine similarity of an array column with a fixed vector, clamped to [-1, 1]."""
    q = F.array(*[F.lit(float(x)) for x in query])
    dot = F.aggregate(F.zip_with(vec, q, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm_v = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    norm_q = sum(float(x) * float(x) for x in query) ** 0.5
    sim = dot / (norm_v * F.lit(norm_q))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sim))


def _rank_top(candidates: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Distributed top-k, then a 1-based rank over the k survivors (a bounded window)."""
    top = candidates.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def word_synonyms(vectors: TitleVectors, spark, words=QUERY_WORDS, k: int = 10) -> DataFrame:
    """Up to ``k`` most similar other vocabulary words for each query word in the vocabulary."""
    table = vectors.word_vectors(spark)
    found = {r["word"]: r["vector"] for r in table.where(F.col("word").isin(list(words))).collect()}
    parts = []
    for word in words:
        query = found.get(word)
        if query is None or not any(query):
            continue
        candidates = table.where(F.col("word") != F.lit(word)).select(
            "word", cosine(F.col("vector"), query).alias("similarity")
        )
        ranked = _rank_top(candidates, [F.desc("similarity"), F.asc("word")], k)
        parts.append(ranked.select(F.lit(word).alias("query_word"), "rank", "word", "similarity"))
    if not parts:
        return spark.createDataFrame([], "query_word string, rank int, word string, similarity double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def similar_products(
    embeddings: DataFrame, query_asin: str | None, k: int = 10
) -> DataFrame:
    """Up to ``k`` other products with non-zero title vectors ranked by cosine to the query's."""
    empty = embeddings.sparkSession.createDataFrame([], "rank int, asin string, similarity double")
    if query_asin is None:
        return empty
    rows = embeddings.where(F.col("asin") == F.lit(query_asin)).select("titleVector").limit(1).collect()
    if not rows or not any(rows[0]["titleVector"]):
        return empty
    query = rows[0]["titleVector"]
    nonzero = F.exists(F.col("titleVector"), lambda x: x != 0.0)
    candidates = embeddings.where((F.col("asin") != F.lit(query_asin)) & nonzero).select(
        "asin", cosine(F.col("titleVector"), query).alias("similarity")
    )
    return _rank_top(candidates, [F.desc("similarity"), F.asc("asin")], k).select(
        "rank", "asin", "similarity"
    )
