"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. All its documents enter the mix as
many whole times as the target holds the source. For the rest one more copy of
some documents is drawn: each document has an inclusion probability, long
documents up to twice that of short ones, and the documents are ranked by their
random odds divided by their inclusion odds. The first in rank fill the
rest; one last document closes what remains as nearly as it can. Random numbers
are hashes of the documents, so every run draws the same mix.

No source is ever sorted as a whole: ranks are counted in narrow ranges, and only
the documents of the range in which the rest is filled are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import saved
from starling.operators.ids import dense_rank_by
from starling.operators.joins import lookup_join

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
# Documents in one range of ranks, on average over all sources.
RANGE_DOCS = 1000
# Documents of this size are halfway between the least and the most preferred.
MIDDLE_WORDS = 500
SEED = 42
SOURCE = ["no_source", "source_name"]


def _measured(docs: DataFrame, carry: Sequence[str], seed: int) -> DataFrame:
    """Size, source and random number in (0, 1) of every document; ``carry`` travels in a struct."""
    text = F.coalesce("text", F.lit(""))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text), 12)
    return docs.select(
        F.struct(*carry).alias("doc"),
        F.col("source").isNull().alias("no_source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        ((draw + 0.5) / F.lit(float(1 << 52))).alias("draw"),
    )


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: float = MAX_COPIES
) -> DataFrame:
    """Add ``target`` to sources with their ``source_size``.

    The sources share ``share`` times all words by weight, at most ``max_copies``
    times their own words each; what exceeds that is shared by the others, again
    by weight, until none exceeds it. Each round needs one row of sums.
    """
    order = dense_rank_by(sources, SOURCE, "place")
    of_place = F.array(*[F.lit(float(w)) for w in weights])
    weighed = saved(
        sources.join(order, SOURCE)
        .withColumn("weight", F.get(of_place, ((F.col("place") - 1) % len(weights)).cast("int")))
        .withColumn("most", max_copies * F.col("source_size")),
        "mix-sources",
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        # A source is full when its weight at this level asks for more than its most.
        is_full = F.col("most") <= F.col("weight") * level
        sums = weighed.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("used"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if sums["full"] == full or not sums["weight"]:
            break
        full, level = sums["full"], (share * total - sums["used"]) / sums["weight"]
    return weighed.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most", "place")


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix_sources(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """How many copies of every document make a mix of the wanted proportions.

    Needs ``doc_id``, ``text`` and ``source``. Returns one row per input row: the
    struct ``doc`` with the columns named in ``carry``, size in words,
    source_size, target (words wanted from the source) and copies, from 0 to
    ``max_copies``. Null texts have size 0. A null source is a source of its own
    and comes last in order. Repeated rows count and are drawn each; documents are
    never cut, so a source of few long documents meets its target only roughly.
    """
    measured = saved(_measured(docs, carry, seed), "mix-documents")
    # From 1 for the shortest documents to 2 for the longest.
    preference = 1 + F.col("size") / (F.col("size") + F.lit(MIDDLE_WORDS))
    sizes = measured.groupBy(*SOURCE).agg(
        F.sum("size").alias("source_size"), F.sum(preference * F.col("size")).alias("preferred")
    )
    targets = source_targets(saved(sizes, "mix-sizes"), weights, share, max_copies)
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + F.lit(1e-12)).cast("int")
    rest = F.greatest(F.lit(0.0), F.col("target") - whole * F.col("source_size"))
    # Inclusion probabilities this many times their preference make up the rest on average.
    per_preference = F.coalesce(F.try_divide(rest, "preferred"), F.lit(0.0))
    plan = targets.select(
        *SOURCE, "source_size", "target", whole.alias("whole"), rest.alias("rest"), per_preference.alias("per_preference")
    )
    inclusion = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), preference * F.col("per_preference")))
    rank = _odds(F.col("draw")) / _odds(inclusion)
    n_ranges = max(1, measured.count() // RANGE_DOCS)
    ranked = (
        lookup_join(measured, saved(plan, "mix-plan"), SOURCE, "draw")
        .withColumn("rank", rank / (1 + rank))
        .withColumn("range", F.floor(F.col("rank") * n_ranges))
        .select("doc", *SOURCE, "size", "source_size", "target", "whole", "rest", "rank", "range")
    )
    return _filled(saved(ranked, "mix-ranks"))


def _filled(ranked: DataFrame) -> DataFrame:
    """Draw documents in order of rank until the rest of their source is filled."""
    ranges = ranked.where(F.col("rest") > 0).groupBy(*SOURCE, "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("range"))
    last = (
        ranges.withColumn("so_far", so_far)
        .where(F.col("so_far") >= F.col("rest"))
        .groupBy(*SOURCE)
        .agg(F.min_by(F.struct("range", (F.col("rest") - F.col("so_far") + F.col("words")).alias("room")), "range").alias("last"))
        .select(*SOURCE, "last.*")
        .withColumnRenamed("range", "last_range")
    )
    placed = lookup_join(ranked, saved(last, "mix-last-ranges"), SOURCE, "rank", "left")
    before = (F.col("rest") > 0) & F.coalesce(F.col("range") < F.col("last_range"), F.lit(True))
    here = F.coalesce(F.col("range") == F.col("last_range"), F.lit(False))
    result = ["doc", "size", "source_size", "target"]

    order = Window.partitionBy(*SOURCE).orderBy("rank", "size", "doc").rowsBetween(Window.unboundedPreceding, 0)
    source = Window.partitionBy(*SOURCE)
    fits = F.col("filled") <= F.col("room")
    # The document whose size is nearest to what is left, if taking it beats leaving a gap.
    gap = F.abs(F.col("size") - F.col("left"))
    ordered = (
        placed.where(here)
        .withColumn("filled", F.sum("size").over(order))
        .withColumn("place", F.row_number().over(Window.partitionBy(*SOURCE).orderBy("rank", "size", "doc")))
        .withColumn("left", F.col("room") - F.coalesce(F.max(F.when(fits, F.col("filled"))).over(source), F.lit(0)))
        .withColumn("closing", F.min(F.when(~fits & (gap < F.col("left")), F.struct(gap, "place"))).over(source)["place"])
        .withColumn("extra", fits | F.coalesce(F.col("place") == F.col("closing"), F.lit(False)))
        .select(*result, (F.col("whole") + F.col("extra").cast("int")).alias("copies"))
    )
    others = placed.where(~here).select(*result, (F.col("whole") + before.cast("int")).alias("copies"))
    return others.unionByName(ordered)
