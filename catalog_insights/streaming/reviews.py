"""Review streams: running reviewer profiles, product ratings, daily counts and quarantine.

Reviews arrive as Parquet files in a folder (any file-based source works the
same way).  Every job is a Structured Streaming query with a checkpoint
folder, so a stopped job restarts where it left off.

Results reach their tables through ``foreachBatch``: each micro-batch writes
its output into a folder named after its batch id, replacing whatever a failed
earlier attempt of the same batch left there.  Replayed batches therefore
overwrite rather than duplicate, which gives exactly-once tables on plain
Parquet.  Aggregating jobs run in update mode, so a batch writes only the keys
it changed; ``latest_rows`` reads the newest version of every key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from catalog_insights.functions import reviews as R
from catalog_insights.operators import reviewers
from catalog_insights.operators.joins import hot_key_salts, join_unique_side
from catalog_insights.operators.staging import stored
from catalog_insights.session import require_checkpoint_root
from catalog_insights.sources.tables import REVIEW_COLUMNS

REVIEW_SCHEMA = StructType(
    [
        StructField(c, DoubleType() if c in ("overall", "unixReviewTime") else StringType())
        for c in REVIEW_COLUMNS
    ]
)

BATCH_COLUMN = "batch_id"


@dataclass
class StreamPaths:
    source: str
    output: str
    checkpoint: str

    @classmethod
    def in_checkpoint_root(cls, spark: SparkSession, job: str, source: str, output: str) -> "StreamPaths":
        """Paths whose checkpoint lives under the cluster's shared ``spark.checkpoint.dir``."""
        return cls(source, output, f"{require_checkpoint_root(spark)}/streams/{job}")


def catalog_keys(spark: SparkSession, products: DataFrame) -> DataFrame:
    """The catalogue's keys as they are when a stream starts, kept in the shared folder.

    Micro-batches join against this one copy; because it is already hash-partitioned on
    ``asin``, each batch shuffles only its own rows, never the catalogue.  Every start reads
    the catalogue anew, so products delivered since the last start are known.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return stored(products.select("asin").repartition(partitions, "asin"))


def known_keys(batch: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct product keys of a micro-batch that are in the catalogue."""
    return batch.select("asin").where(F.col("asin").isNotNull()).distinct().join(keys, "asin", "left_semi")


def unknown_keys(batch: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct product keys of a micro-batch that are not in the catalogue."""
    named = batch.select("asin").where(F.col("asin").isNotNull()).distinct()
    return named.join(known_keys(batch, keys), "asin", "left_anti")


def read_review_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Reviews arriving as Parquet files in ``source``, with the declared review schema."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source).select(*REVIEW_COLUMNS)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write this batch's own folder; a replayed batch replaces only what its earlier attempt wrote."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def _start(stream: DataFrame, paths: StreamPaths, handler, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_rows(spark: SparkSession, path: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """Newest version of each key across the batch folders of an update-mode table.

    With ``snapshot`` (written by ``compact_changes``), only batches newer than
    the snapshot are read next to it, so reads do not grow with the stream's age.
    """
    changes = spark.read.parquet(path)
    if snapshot:
        base = spark.read.parquet(snapshot)
        covered = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if covered is not None:
            changes = changes.where(F.col(BATCH_COLUMN) > F.lit(covered))
        changes = changes.unionByName(base.select(*changes.columns))
    value_cols = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v")
    )
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def compact_changes(spark: SparkSession, path: str, keys: list[str], snapshot_out: str) -> str:
    """Write the newest version of every key, tagged with the last batch it covers, as a new snapshot."""
    covered = spark.read.parquet(path).agg(F.max(BATCH_COLUMN)).first()[0]
    newest = latest_rows(spark, path, keys).withColumn(BATCH_COLUMN, F.lit(covered).cast("int"))
    newest.write.mode("errorifexists").parquet(snapshot_out)
    return snapshot_out


# --- reviewer profiles -----------------------------------------------------------

def start_reviewer_profiles(
    spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running reviewer profiles; the same aggregate as the batch job, kept in state."""
    profiles = reviewers.reviewer_profiles(read_review_stream(spark, paths.source, files_per_batch))
    return _start(
        profiles, paths, lambda df, bid: _write_batch(df, paths.output, bid), "update", available_now
    )


def reviewer_profiles_result(spark: SparkSession, output: str) -> DataFrame:
    """Current reviewer profiles: the newest version of every reviewer in the output table."""
    return latest_rows(spark, output, ["reviewerID"])


# --- product ratings ----------------------------------------------------------------

def start_product_ratings(
    spark: SparkSession,
    paths: StreamPaths,
    products: DataFrame,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running mean and count of present ratings per catalogue product named by reviews.

    State holds one row per product key seen; each batch writes the changed
    rows of catalogue products only (keys naming no product are dropped).
    """
    stream = read_review_stream(spark, paths.source, files_per_batch)
    rating = R.present_rating("overall")
    per_key = stream.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.avg(rating).alias("meanRating"), F.count(rating).alias("countRating")
    )
    keys = catalog_keys(spark, products)

    def write(changes: DataFrame, batch_id: int) -> None:
        _write_batch(changes.join(keys, "asin", "left_semi"), paths.output, batch_id)

    return _start(per_key, paths, write, "update", available_now)


def product_ratings_result(spark: SparkSession, output: str) -> DataFrame:
    """Current ratings of catalogue products: the newest version of every product in the output table."""
    return latest_rows(spark, output, ["asin"])


# --- daily counts with late rows --------------------------------------------------

def start_daily_review_counts(
    spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Reviews, rated reviews and mean rating per UTC review day, late rows included.

    The state holds one small row per calendar day, so it is bounded by the
    calendar (about 365 rows a year) whatever the review volume.  It needs no
    watermark, and a row counts however late it arrives.
    """
    rating = R.present_rating("overall")
    days = read_review_stream(spark, paths.source, files_per_batch).select(R.review_date("unixReviewTime").alias("review_date"), rating.alias("r"))
    daily = days.where("review_date is not null").groupBy("review_date").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("r").alias("rated_reviews"), F.avg("r").alias("mean_rating")
    )
    return _start(daily, paths, lambda df, bid: _write_batch(df, paths.output, bid), "update", available_now)


def daily_review_counts_result(spark: SparkSession, output: str) -> DataFrame:
    """Current daily counts: the newest version of every day in the output table."""
    return latest_rows(spark, output, ["review_date"])


# --- clean / quarantine routing --------------------------------------------------

def start_orphan_quarantine(
    spark: SparkSession,
    paths: StreamPaths,
    quarantine: str,
    products: DataFrame,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append reviews of known products to ``paths.output`` and the rest, with a reason, to ``quarantine``.

    Each micro-batch first matches its distinct product keys against the
    stored, key-partitioned catalogue keys (only the batch's keys move).  Its
    rows then meet the keys that no product has.  These are usually few, so
    the rows stay where they are; if they are many, rows and keys are
    shuffled, salting keys that own a large share of the batch.
    """
    keys = catalog_keys(spark, products)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        unknown = unknown_keys(batch, keys).withColumn("_unknown", F.lit(True)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hot = hot_key_salts(batch, "asin")
            # Both writes join these keys; once computed, their true size decides how.
            unknown.count()
            marked = join_unique_side(batch, unknown, "asin", "left", hot)
            is_clean = F.col("asin").isNotNull() & F.col("_unknown").isNull()
            clean = marked.where(is_clean).select(*REVIEW_COLUMNS)
            held = marked.where(~is_clean).select(
                *REVIEW_COLUMNS,
                F.when(F.col("asin").isNull(), F.lit("null_asin")).otherwise(F.lit("unknown_asin")).alias("reason"),
            )
            _write_batch(clean, paths.output, batch_id)
            _write_batch(held, quarantine, batch_id)
        finally:
            unknown.unpersist()
            batch.unpersist()

    stream = read_review_stream(spark, paths.source, files_per_batch)
    return _start(stream, paths, route, "append", available_now)


def appended_rows(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows appended by every batch, without the batch folder column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop(BATCH_COLUMN)
