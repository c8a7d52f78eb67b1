"""Continuous versions of the rating jobs, on Structured Streaming.

Sources are folders of Parquet files that grow as data lands (rating rows,
raw file lines, target requests). Every job keeps its progress and operator
state in a checkpoint folder, so a stopped or crashed job resumes where it left
off without losing or doubling rows.

Results that are updated in place (current ratings, daily counts, user means,
predictions, similar pairs) are written by ``foreachBatch`` as an upsert log:
each micro-batch appends its changed rows under ``batch_id=N``, and readers take
the newest batch's row per key. A micro-batch that is replayed after a failure
appends the same rows again, which readers resolve to the same answer, so no
output is ever deleted or rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from starling.functions.columns import utc_day, valid_stars
from starling.operators import neighbors as N
from starling.operators import similarity as S
from starling.operators.ratings import BUSINESS, PAIR, USER
from starling.session import materialize
from starling.sources import rating_files as L
from starling.sources import versioned as V
from starling.sources.tables import HOLDOUT_SCHEMA, REVIEW_LINES_SCHEMA, REVIEWS_SCHEMA

BATCH = "batch_id"


# ---------------------------------------------------------------- sources and log tables


def read_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder as a stream, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(table_dir)


def read_upserts(
    spark: SparkSession, table_dir: str, key: list[str], up_to_batch: int | None = None
) -> DataFrame:
    """Current rows of an upsert log: per key, the row of the newest batch."""
    log = spark.read.parquet(table_dir)
    if up_to_batch is not None:
        log = log.where(F.col(BATCH) <= up_to_batch)
    values = [c for c in log.columns if c not in key and c != BATCH]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*key).agg(newest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- ingest raw files


def ingest_review_lines(
    spark: SparkSession,
    source_dir: str,
    ratings_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Parse arriving lines into a ratings table and a quarantine table.

    Lines delivered twice are dropped by streaming de-duplication on
    (file_name, line_no); both tables are written by the exactly-once file
    sink, so a restart neither loses nor repeats a row.
    """
    lines = read_stream(spark, source_dir, REVIEW_LINES_SCHEMA, max_files_per_trigger)
    classified = L.classify_lines(lines)
    good = classified.where(F.col("reason").isNull()).select(*L.LINE_KEY, "user_id", "business_id", "stars")
    bad = classified.where(F.col("reason").isNotNull()).select(*L.LINE_KEY, "line", "reason")
    root = checkpoint_dir.rstrip("/")
    return [
        _run(
            good.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/good")
            .option("path", ratings_dir),
            available_now,
        ),
        _run(
            bad.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/bad")
            .option("path", quarantine_dir),
            available_now,
        ),
    ]


# ---------------------------------------------------------------- merge raw files


def snapshot(df: DataFrame, table_dir: str) -> DataFrame:
    """``df`` as it was when first saved at ``table_dir``, so a restarted job sees the same rows."""
    spark = df.sparkSession
    if V.latest_version(spark, table_dir) == 0:
        V.append_version(df, table_dir)
    return V.read_latest(spark, table_dir)


def merge_rating_lines(
    spark: SparkSession,
    source_dir: str,
    base: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert arriving rating lines into the ratings ``base``; set bad lines aside.

    Every rating keeps its file and line, and readers take the newest per pair, so
    neither the order of arrival nor repeated deliveries matter.
    """
    snapshot(base.select(*PAIR, "stars"), f"{table_dir}/base")
    lines = read_stream(spark, source_dir, REVIEW_LINES_SCHEMA, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        classified = L.classify_lines(batch).persist()
        try:
            good = L.newest_ratings(classified.where(F.col("reason").isNull()))
            bad = classified.where(F.col("reason").isNotNull()).select(*L.LINE_KEY, "line", "reason")
            _append_batch(good, f"{table_dir}/incoming", batch_id)
            _append_batch(bad, f"{table_dir}/quarantine", batch_id)
        finally:
            classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    return _run(writer, available_now)


def read_merged_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ratings with their origin, 'incoming' or 'reviews'."""
    incoming = spark.read.schema(
        "user_id string, business_id string, stars double, file_name string, line_no long"
    ).parquet(f"{table_dir}/incoming")
    base = V.read_latest(spark, f"{table_dir}/base").select(
        "*", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")
    )
    origin = F.when(F.col("file_name").isNull(), "reviews").otherwise("incoming").alias("origin")
    return L.merge_incoming_ratings(base, incoming).select(*PAIR, "stars", origin)


def read_merge_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bad lines of the merged files, each once."""
    bad = spark.read.schema("file_name string, line_no long, line string, reason string")
    return L.distinct_lines(bad.parquet(f"{table_dir}/quarantine"))


# ---------------------------------------------------------------- current ratings


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("rated_at", "loaded_at", "review_id", "stars")).alias("_w")
    return rows.groupBy(*PAIR).agg(newest)


def latest_ratings(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest valid rating per (user, business) as ratings stream in.

    A streaming max() over (rated_at, loaded_at, review_id) per pair: a late,
    older row never wins, and nothing is dropped for being late.
    """
    rows = read_stream(spark, source_dir, REVIEWS_SCHEMA, max_files_per_trigger).where(valid_stars("stars"))
    current = _newest(rows).select(*PAIR, "_w.stars", "_w.rated_at", "_w.loaded_at", "_w.review_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, table_dir, batch_id)

    writer = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    return _run(writer, available_now)


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = spark.read.parquet(table_dir)
    newest = F.max(F.struct("rated_at", "loaded_at", "review_id", "stars")).alias("_w")
    return rows.groupBy(*PAIR).agg(newest).select(*PAIR, "_w.stars", "_w.rated_at")


# ---------------------------------------------------------------- daily counts


def daily_business_ratings(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count and star sum per business and UTC day of rated_at.

    Each review_id counts once (streaming de-duplication); late reviews update
    the day they were given, however late they arrive.
    """
    rows = read_stream(spark, source_dir, REVIEWS_SCHEMA, max_files_per_trigger).where(valid_stars("stars"))
    daily = (
        rows.dropDuplicates(["review_id"])
        .groupBy(BUSINESS, utc_day("rated_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("sum_stars"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, table_dir, batch_id)

    writer = daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    return _run(writer, available_now)


def read_daily_business_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = read_upserts(spark, table_dir, [BUSINESS, "day"])
    return cur.select(BUSINESS, "day", "n", "sum_stars", (F.col("sum_stars") / F.col("n")).alias("mean_stars"))


# ---------------------------------------------------------------- user means

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class UserTotals(StatefulProcessor):
    """A user's current rating per business, and the count and sum of their stars.

    A row replaces the rating of its business only when newer by (rated_at,
    loaded_at, review_id); the totals then change by the difference. Each
    business is a state entry of its own, so a batch reads and writes entries for
    its new ratings alone, however many the user has.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ratings = handle.getMapState(
            "ratings", f"{BUSINESS} string", "rated_us long, loaded_us long, review_id string, stars double"
        )
        self.totals = handle.getValueState("totals", "n long, stars double")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        newest: dict[str, tuple] = {}
        for row in rows:
            rating = (row.rated_us, row.loaded_us, row.review_id, row.stars)
            if row.business_id not in newest or rating[:3] > newest[row.business_id][:3]:
                newest[row.business_id] = rating
        n, stars = self.totals.get() if self.totals.exists() else (0, 0.0)
        for business, rating in newest.items():
            old = self.ratings.getValue((business,)) if self.ratings.containsKey((business,)) else None
            if old is None or rating[:3] > tuple(old)[:3]:
                self.ratings.updateValue((business,), rating)
                n, stars = n + (old is None), stars + rating[3] - (old[3] if old else 0.0)
        self.totals.update((n, stars))
        yield Row(user_id=key[0], n=n, mean=stars / n)

    def close(self) -> None:
        pass


def user_means(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each user's mean over their current ratings, kept up to date.

    When a newer rating supersedes an older one for the same business, the
    older stars leave the mean. See UserTotals for the state, which lies in a
    RocksDB store that only this query uses.
    """
    rows = (
        read_stream(spark, source_dir, REVIEWS_SCHEMA, max_files_per_trigger)
        .where(valid_stars("stars"))
        .select(
            USER,
            BUSINESS,
            "review_id",
            "stars",
            F.unix_micros("rated_at").alias("rated_us"),
            F.unix_micros("loaded_at").alias("loaded_us"),
        )
    )
    means = rows.groupBy(USER).transformWithState(
        UserTotals(), f"{USER} string, n long, mean double", outputMode="Update", timeMode="None"
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, table_dir, batch_id)

    writer = means.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    # A query copies the session's settings when it starts.
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return _run(writer, available_now)
    finally:
        spark.conf.set(_PROVIDER, before)


def read_user_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserts(spark, table_dir, [USER])


# ---------------------------------------------------------------- similar pairs


def similar_businesses(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    threshold: float = 0.5,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the pairs with rater-set Jaccard >= threshold current as ratings arrive.

    Each micro-batch appends its (user, business) rows to an interactions log
    and recomputes only the pairs that touch a business with new raters: pairs
    elsewhere cannot have changed. They are found by the exact search of
    ``operators.similarity``, which never forms most pairs with a common rater. The pair table is versioned by batch id;
    version N is version N-1 without the touched pairs, plus the touched pairs
    that now reach the threshold, so pairs also leave when they fall below it.
    """
    root = table_dir.rstrip("/")
    inter_dir, pairs_dir = f"{root}/interactions", f"{root}/pairs"
    rows = read_stream(spark, source_dir, REVIEWS_SCHEMA, max_files_per_trigger).select(*PAIR)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _append_batch(batch.distinct(), inter_dir, batch_id)
        seen = materialize(session.read.parquet(inter_dir).where(F.col(BATCH) <= batch_id).select(*PAIR).distinct())
        # Written once: the search and the table of pairs read it several times.
        touched = materialize(batch.select(BUSINESS).distinct())
        fresh = _pairs_touching(seen, touched, threshold)
        try:
            prior = session.read.parquet(pairs_dir).where(F.col(BATCH) < batch_id)
            last = prior.agg(F.max(BATCH)).first()[0]
        except AnalysisException:  # no version written yet
            prior, last = None, None
        if last is not None:
            old = _pairs_only(prior.where(F.col(BATCH) == last).drop(BATCH)).distinct()
            t1 = touched.select(F.col(BUSINESS).alias(S.B1))
            t2 = touched.select(F.col(BUSINESS).alias(S.B2))
            kept = old.join(t1, S.B1, "left_anti").join(t2, S.B2, "left_anti")
            fresh = kept.unionByName(fresh)
        # One marker row per version, so that a version without pairs still exists.
        marker = session.createDataFrame([(None, None, None)], fresh.schema)
        _append_batch(fresh.unionByName(marker), pairs_dir, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresh)
    return _run(writer, available_now)


def _pairs_touching(pairs_ui: DataFrame, touched: DataFrame, threshold: float) -> DataFrame:
    """Exact similar pairs with at least one business in ``touched``."""
    users = S.users_by_rarity(pairs_ui)
    pairs, names = S.numbered(pairs_ui, users)
    changed = names.join(touched, BUSINESS).select(F.col("idx").alias(BUSINESS))
    found = S.similar_businesses_exact(pairs, threshold, changed=changed, n_users=users.count())
    return S.with_names(found, names)


def _pairs_only(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(S.B1).isNotNull())


def read_similar_businesses(spark: SparkSession, table_dir: str) -> DataFrame:
    pairs = spark.read.parquet(f"{table_dir.rstrip('/')}/pairs")
    last = pairs.agg(F.max(BATCH)).first()[0]
    return _pairs_only(pairs.where(F.col(BATCH) == F.lit(last)).drop(BATCH)).distinct()


# ---------------------------------------------------------------- scoring requests


def saved_item_model(train: DataFrame, model_dir: str) -> N.ItemModel:
    """The item-based model of ``train``, made when it is not complete at ``model_dir`` yet."""
    spark = train.sparkSession
    tables = [f"{model_dir}/{name}" for name in N.ItemModel._fields]
    if any(V.latest_version(spark, table) == 0 for table in tables):
        for rows, table in zip(N.item_model(train), tables):
            V.append_version(rows, table)
    return N.ItemModel(*[V.read_latest(spark, table) for table in tables])


def score_targets(
    spark: SparkSession,
    source_dir: str,
    train: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Answer arriving target requests with item-based predictions.

    ``train`` is saved beside the checkpoint at the first start, with the business
    weights and means that follow from it. Every later batch and restart uses these
    copies, whatever ratings have arrived since.
    """
    root = checkpoint_dir.rstrip("/")
    fixed = snapshot(train.select(*PAIR, "stars"), f"{root}-train")
    model = saved_item_model(fixed, f"{root}-model")
    requests = read_stream(spark, source_dir, HOLDOUT_SCHEMA, max_files_per_trigger).select(*PAIR)

    def answer(batch: DataFrame, batch_id: int) -> None:
        _append_batch(N.predict_item_cf(fixed, batch.distinct(), model=model), table_dir, batch_id)

    writer = requests.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(answer)
    return _run(writer, available_now)


def read_scored_targets(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserts(spark, table_dir, PAIR)
