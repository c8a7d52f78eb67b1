"""Similar businesses: businesses whose rater sets overlap, by Jaccard similarity.

Two routes lead to the same pairs:

* MinHash + banding (locality-sensitive hashing). Each business's rater set is
  summarised by minimum hash values; businesses whose signatures agree on a
  whole band become candidates, and every candidate is verified on the true
  rater sets, so a reported similarity is never an estimate.
* An exact similarity self-join with prefix filtering. With users ordered from
  rarest to most frequent, two sets with Jaccard >= t must share a user among
  the first |x| - ceil(t*|x|) + 1 users of each set. Only those prefix users
  are paired up, which skips the very frequent users that would otherwise
  produce most of the pairs, and a length filter drops pairs whose sizes alone
  rule out the threshold. Survivors are verified exactly.

Verification joins each pair to the rater list of its smaller business and
probes the larger one by (business, user), so its cost is the sum of the
smaller set sizes and no business's whole rater set is ever gathered in one
place.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.ids import dense_rank_by, encode_ids, id_dictionary
from starling.operators.joins import lookup_join, split_join
from starling.operators.ratings import BUSINESS, PAIR, USER, rater_counts
from starling.session import materialize

B1, B2 = "business_id_1", "business_id_2"
PAIR_KEY = [B1, B2]

# Number of hashes whose coefficients may be read into the plan as literals.
MAX_FAMILY_SIZE = 10_000

# Raters of one business that one task summarises.
RATERS_PER_TASK = 10_000

# Tasks over which the pairs of one business are dealt.
PAIR_BLOCKS = 16


def _check_threshold(threshold: float) -> None:
    if not 0.0 < threshold <= 1.0:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")


def filter_similarity(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs at or above the threshold (inclusive)."""
    return pairs.where(F.col("similarity") >= F.lit(threshold))


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Ascending code-point order of business_id_1, then business_id_2 (a range-partitioned sort)."""
    return pairs.orderBy(B1, B2)


def users_by_rarity(pairs_ui: DataFrame) -> DataFrame:
    """Users numbered ``idx`` from the one with the fewest businesses to the one with the most."""
    counts = pairs_ui.groupBy(USER).agg(F.count(F.lit(1)).alias("_f"))
    return dense_rank_by(counts, ["_f", USER]).select(USER, F.col("idx").cast("int").alias("idx"))


def numbered(pairs_ui: DataFrame, users: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The pairs with numbers in place of both IDs, and the business of each number.

    Numbers follow the order of the IDs, so every step here works on them alike and
    moves far fewer bytes; ``with_names`` puts the IDs back into its result. ``users``
    may bring other numbers for the users.
    """
    users = id_dictionary(pairs_ui, USER) if users is None else users
    businesses = id_dictionary(pairs_ui, BUSINESS)
    rows = encode_ids(pairs_ui.select(*PAIR), users, businesses)
    return materialize(rows.withColumnsRenamed({"user_idx": USER, "business_idx": BUSINESS})), businesses


def with_names(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business pairs with the IDs that belong to their numbers."""
    columns = pairs.columns
    for own in (B1, B2):
        names = businesses.select(F.col("idx").alias("_idx"), F.col(BUSINESS).alias(own))
        pairs = pairs.withColumnRenamed(own, "_idx").join(names, "_idx").drop("_idx")
    return pairs.select(*columns)


# ---------------------------------------------------------------- MinHash + LSH


def hash_family(family: DataFrame) -> list[tuple[int, int]]:
    """The (a, b) coefficients of a hash family table (k, a, b), in order of k.

    The family is a fixed parameter table, so its size is checked and it is
    read into the plan as literals.
    """
    rows = family.orderBy("k").limit(MAX_FAMILY_SIZE + 1).collect()
    if len(rows) > MAX_FAMILY_SIZE:
        raise ValueError(f"hash family larger than {MAX_FAMILY_SIZE} rows")
    return [(int(r["a"]), int(r["b"])) for r in rows]


def user_numbers(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Users numbered 1..m in code-point order of user_id, and m."""
    numbered = dense_rank_by(pairs.select(USER), [USER], "x")
    return numbered, numbered.count()


def minhash_signatures(
    pairs: DataFrame,
    coefficients: Sequence[tuple[int, int]],
    numbering: DataFrame | None = None,
    modulus: int | None = None,
) -> DataFrame:
    """Each business's signature; see ``sized_signatures``."""
    return sized_signatures(pairs, coefficients, numbering, modulus).select(BUSINESS, "signature")


def sized_signatures(
    pairs: DataFrame,
    coefficients: Sequence[tuple[int, int]],
    numbering: DataFrame | None = None,
    modulus: int | None = None,
) -> DataFrame:
    """Rater count and signature[k] = min over the business's raters u of (a_k * x(u) + b_k) mod m.

    ``pairs`` are distinct (user_id, business_id); ``numbering`` maps user_id to
    x (1..m in ID order by default) and ``modulus`` defaults to m. One aggregate
    with one min() per hash: the map side combines, so a hot business costs no
    more shuffle than any other.
    """
    if numbering is None:
        numbering, m = user_numbers(pairs)
    else:
        m = modulus if modulus is not None else numbering.count()
    if modulus is not None:
        m = modulus
    if m <= 0:
        return pairs.sparkSession.createDataFrame([], "business_id string, n_raters bigint, signature array<bigint>")
    x = F.col("x").cast("bigint")
    mins = [
        F.min(F.pmod(F.lit(a) * x + F.lit(b), F.lit(m))) for a, b in coefficients
    ]
    numbered = pairs.join(numbering.select(USER, "x"), USER)
    return (
        near_each_other(numbered, rater_counts(pairs), "x")
        .groupBy(BUSINESS)
        .agg(F.count(F.lit(1)).alias("n_raters"), F.array(*mins).alias("signature"))
    )


def near_each_other(rows: DataFrame, counts: DataFrame, spread_by: str) -> DataFrame:
    """The same rows, those of a business in one task, or in several if it has very many raters.

    A signature is far wider than a rating. Formed where the ratings happen to lie,
    each business would send nearly as many partial signatures as it has raters.
    """
    blocks = F.ceil(F.col("n_raters") / RATERS_PER_TASK).cast("int").alias("_blocks")
    # At most one business for every RATERS_PER_TASK ratings.
    large = F.broadcast(counts.where(F.col("n_raters") > RATERS_PER_TASK).select(BUSINESS, blocks))
    block = F.pmod(F.xxhash64(spread_by), F.coalesce("_blocks", F.lit(1))).alias("_block")
    dealt = rows.join(large, BUSINESS, "left").select(*rows.columns, block)
    return dealt.repartition(BUSINESS, "_block").drop("_block")


def lsh_bands(signatures: DataFrame, bands: int) -> DataFrame:
    """Cut each signature into ``bands`` consecutive slices, band numbers from 1."""
    width = F.size("signature")
    rows = F.floor(width / F.lit(bands)).cast("int")
    slices = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.slice("signature", j * rows + 1, rows),
    )
    return signatures.select(
        BUSINESS, F.posexplode(slices).alias("_pos", "bucket")
    ).select(BUSINESS, (F.col("_pos") + 1).cast("int").alias("band"), "bucket")


def check_banding(num_hashes: int, bands: int) -> None:
    if bands <= 0 or num_hashes % bands != 0:
        raise ValueError(f"{num_hashes} hashes cannot be cut into {bands} equal bands")


def lsh_buckets(band_rows: DataFrame) -> DataFrame:
    """Businesses that agree on a whole band, for buckets of two or more."""
    return (
        band_rows.groupBy("band", "bucket")
        .agg(F.sort_array(F.collect_set(BUSINESS)).alias("businesses"))
        .withColumn("n", F.size("businesses").cast("bigint"))
        .where(F.col("n") >= 2)
    )


def lsh_candidate_pairs(band_rows: DataFrame) -> DataFrame:
    """Pairs sharing a bucket in at least one band, once, with the band count.

    A self-join on (band, bucket); large buckets are split across tasks.
    """
    left = band_rows.select("band", "bucket", F.col(BUSINESS).alias(B1))
    right = band_rows.select("band", "bucket", F.col(BUSINESS).alias(B2))
    joined = split_join(left, right, ["band", "bucket"], F.col(B1) < F.col(B2))
    return joined.groupBy(B1, B2).agg(F.count(F.lit(1)).cast("int").alias("n_bands"))


def size_class(n: Column, threshold: float) -> Column:
    """Class of a rater count; only sets of the same or of adjacent classes can reach the threshold."""
    if threshold == 1.0:
        return n.cast("int")
    return F.floor(F.log(n.cast("double")) / F.lit(-math.log(threshold)) + F.lit(1e-9)).cast("int")


def reaches(n_1: Column, n_2: Column, threshold: float) -> Column:
    """Whether sets of these sizes can have Jaccard >= threshold at all."""
    return F.least(n_1, n_2) >= F.lit(threshold) * F.greatest(n_1, n_2) - F.lit(1e-9)


def sized_candidates(signatures: DataFrame, bands: int, threshold: float) -> DataFrame:
    """Pairs that share a band and whose sizes allow the threshold, with n_1 and n_2.

    ``signatures`` carries n_raters. The join key is a hash of the band, its values
    and the size class. The smaller class of a pair looks for its own class and for
    the next, so businesses of too different sizes never meet. Clashing hashes add
    candidates, which verification drops.
    """
    width = F.floor(F.size("signature") / F.lit(bands)).cast("int")
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda j: F.xxhash64(j, F.slice("signature", j * width + 1, width))
    )
    rows = signatures.select(
        BUSINESS, "n_raters", size_class(F.col("n_raters"), threshold).alias("_class"), F.explode(keys).alias("_band")
    )
    next_class = F.explode(F.array(F.lit(0), F.lit(1)))
    small = rows.select(F.col(BUSINESS).alias("_s"), F.col("n_raters").alias("_ns"), "_class", "_band", next_class.alias("_up")).select(
        "_s", "_ns", "_up", F.xxhash64("_band", F.col("_class") + F.col("_up")).alias("_key")
    )
    big = rows.select(F.col(BUSINESS).alias("_b"), F.col("n_raters").alias("_nb"), F.xxhash64("_band", "_class").alias("_key"))
    once = (F.col("_up") == 1) | (F.col("_s") < F.col("_b"))
    met = split_join(small, big, "_key", once & reaches(F.col("_ns"), F.col("_nb"), threshold))
    in_order = F.col("_s") < F.col("_b")
    return met.select(
        F.least("_s", "_b").alias(B1),
        F.greatest("_s", "_b").alias(B2),
        F.when(in_order, F.col("_ns")).otherwise(F.col("_nb")).alias("n_1"),
        F.when(in_order, F.col("_nb")).otherwise(F.col("_ns")).alias("n_2"),
    ).distinct()


# ---------------------------------------------------------------- exact checks


def with_sizes(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach n_1 and n_2, the distinct rater counts of both businesses."""
    c1 = counts.select(F.col(BUSINESS).alias(B1), F.col("n_raters").alias("n_1"))
    c2 = counts.select(F.col(BUSINESS).alias(B2), F.col("n_raters").alias("n_2"))
    return pairs.join(c1, B1).join(c2, B2)


def overlaps(sized_pairs: DataFrame, pairs_ui: DataFrame) -> DataFrame:
    """Exact common-rater counts and Jaccard similarity of the given pairs that have a common rater.

    ``sized_pairs`` carries n_1 and n_2. Each pair is expanded over the raters
    of its smaller business, then probed against the larger business by
    (business, user), a key that is unique in ``pairs_ui``.
    """
    first_small = F.col("n_1") <= F.col("n_2")
    sized = [B1, B2, "n_1", "n_2"]
    probe = sized_pairs.select(
        *sized,
        F.when(first_small, F.col(B1)).otherwise(F.col(B2)).alias("_s"),
        F.when(first_small, F.col(B2)).otherwise(F.col(B1)).alias("_o"),
    )
    members = pairs_ui.select(F.col(BUSINESS).alias("_s"), USER)
    expanded = split_join(members, probe, "_s")
    others = pairs_ui.select(F.col(BUSINESS).alias("_o"), USER)
    hits = expanded.join(others, ["_o", USER], "left_semi")
    common = hits.groupBy(*sized).agg(F.count(F.lit(1)).alias("common"))
    union = (F.col("n_1") + F.col("n_2") - F.col("common")).cast("double")
    return common.withColumn("similarity", F.col("common") / union)


def similar_among(sized_pairs: DataFrame, pairs_ui: DataFrame, threshold: float) -> DataFrame:
    """The given pairs whose true similarity reaches the threshold."""
    return filter_similarity(overlaps(sized_pairs, pairs_ui), threshold).select(B1, B2, "similarity")


def candidate_jaccard(candidates: DataFrame, pairs_ui: DataFrame) -> DataFrame:
    """Exact Jaccard on the true rater sets for every candidate pair; 0 without a common rater."""
    candidates = materialize(candidates.select(*PAIR_KEY))
    found = overlaps(with_sizes(candidates, rater_counts(pairs_ui)), pairs_ui)
    return candidates.join(found, PAIR_KEY, "left").select(
        B1, B2, F.coalesce("common", F.lit(0)).alias("common"), F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )


def similar_businesses_lsh(
    pairs_ui: DataFrame,
    coefficients: Sequence[tuple[int, int]],
    threshold: float = 0.5,
    bands: int = 50,
    numbering: DataFrame | None = None,
    modulus: int | None = None,
) -> DataFrame:
    """Pairs with Jaccard >= threshold, found through MinHash banding and verified once each."""
    _check_threshold(threshold)
    check_banding(len(coefficients), bands)
    # One row per business; written once so that banding and the bucket join reuse it.
    signatures = materialize(sized_signatures(pairs_ui, coefficients, numbering, modulus))
    return similar_among(materialize(sized_candidates(signatures, bands, threshold)), pairs_ui, threshold)


def random_coefficients(num_hashes: int = 100, low: int = 1, high: int = 12000) -> list[tuple[int, int]]:
    """Fresh, unseeded (a, b) draws from low..high, as in a one-off rerun."""
    rng = random.SystemRandom()
    return [(rng.randint(low, high), rng.randint(low, high)) for _ in range(num_hashes)]


# ---------------------------------------------------------------- exact join


def business_pair_overlap(pairs_ui: DataFrame) -> DataFrame:
    """Every pair of businesses with a common rater: common, sizes, Jaccard.

    The output itself has one row per co-rated pair; it is produced by a
    self-join on the user, split for very active users. Few pairs share more than
    one rater, so rows are not counted before they are sent. They go to tasks by
    their first business and a block of the second: neighbouring rows then repeat
    the first, which compresses well, and a popular business still has many tasks.
    """
    sized = materialize(pairs_ui.select(USER, BUSINESS).join(rater_counts(pairs_ui), BUSINESS))
    left = sized.select(USER, F.col(BUSINESS).alias(B1), F.col("n_raters").alias("n_1"))
    right = sized.select(USER, F.col(BUSINESS).alias(B2), F.col("n_raters").alias("n_2"))
    co = split_join(left, right, USER, F.col(B1) < F.col(B2))
    block = F.pmod(F.xxhash64(B2), F.lit(PAIR_BLOCKS)).cast("int").alias("_block")
    sent = co.select(B1, block, B2, "n_1", "n_2").repartition(B1, "_block")
    common = sent.groupBy(B1, "_block", B2, "n_1", "n_2").agg(F.count(F.lit(1)).alias("common"))
    union = (F.col("n_1") + F.col("n_2") - F.col("common")).cast("double")
    return common.select(B1, B2, "common", "n_1", "n_2", (F.col("common") / union).alias("similarity"))


def prefix_tokens(
    pairs_ui: DataFrame, threshold: float, histogram_buckets: int = 4096, n_users: int | None = None
) -> DataFrame:
    """The (business, user) rows that make up each business's probing prefix.

    Users are ranked globally from rarest to most frequent. A business of n
    raters needs its p = n - ceil(t*n) + 1 lowest-ranked users. To avoid
    sorting any business's raters in one task, ranks are grouped into
    ``histogram_buckets`` ranges; per business a running count over its
    non-empty ranges (at most that many rows) finds the range holding the p-th
    user, and every user up to the end of that range is kept. Keeping a few
    more users than p never loses a pair. Each row carries n_raters and before,
    the number of the business's raters in lower ranges. If users are already
    numbered by rarity (see ``users_by_rarity``), ``n_users`` is their number.
    """

    def bucket(rank: str, n: int) -> Column:
        return F.floor((F.col(rank) - 1) / F.lit(max(1, math.ceil(n / histogram_buckets)))).cast("long").alias("_bk")

    if n_users is None:
        freq = pairs_ui.groupBy(USER).agg(F.count(F.lit(1)).alias("_f"))
        order = dense_rank_by(freq, ["_f", USER], "_g")
        ranges = order.select(USER, bucket("_g", order.count()))
        tok = materialize(pairs_ui.select(USER, BUSINESS).join(ranges, USER))
    else:
        tok = pairs_ui.select(USER, BUSINESS, bucket(USER, n_users))
    business = Window.partitionBy(BUSINESS)
    running = business.orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)
    needed = F.col("n_raters") - F.ceil(F.lit(threshold) * F.col("n_raters") - F.lit(1e-9)) + 1
    kept = (
        tok.groupBy(BUSINESS, "_bk")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("before", F.sum("_c").over(running) - F.col("_c"))
        .withColumn("n_raters", F.sum("_c").over(business))
        .where(F.col("before") < needed)
    )
    return tok.join(kept, [BUSINESS, "_bk"]).select(USER, BUSINESS, "n_raters", "before")


def exact_candidates(prefix: DataFrame, threshold: float, changed: DataFrame | None = None) -> DataFrame:
    """Pairs that share a prefix user and can still reach the threshold there, with n_1 and n_2.

    At the first user that two sets share, nothing before it is common, so their
    overlap is at most what remains of either set from this user on. ``changed``
    lists businesses, each once; only pairs with one of them are then formed.
    """
    wanted = F.lit(True)
    if changed is not None:
        prefix = prefix.join(changed.select(BUSINESS, F.lit(True).alias("_changed")), BUSINESS, "left")
        wanted = F.coalesce("_changed", F.lit(False))

    def side(business: str, i: int) -> DataFrame:
        remaining = (F.col("n_raters") - F.col("before")).alias(f"_left_{i}")
        columns = [F.col("n_raters").alias(f"n_{i}"), remaining, wanted.alias(f"_wanted_{i}")]
        return prefix.select(USER, F.col(BUSINESS).alias(business), *columns)

    # Jaccard >= t means an overlap of at least t / (1 + t) of both sizes together.
    overlap = F.lit(threshold / (1 + threshold)) * (F.col("n_1") + F.col("n_2")) - F.lit(1e-9)
    possible = reaches(F.col("n_1"), F.col("n_2"), threshold) & (F.least("_left_1", "_left_2") >= overlap)
    once = (F.col(B1) < F.col(B2)) & (F.col("_wanted_1") | F.col("_wanted_2"))
    met = split_join(side(B1, 1), side(B2, 2), USER, once & possible)
    return met.select(B1, B2, "n_1", "n_2").distinct()


def similar_businesses_exact(
    pairs_ui: DataFrame,
    threshold: float = 0.5,
    histogram_buckets: int = 4096,
    changed: DataFrame | None = None,
    n_users: int | None = None,
) -> DataFrame:
    """Every pair with rater-set Jaccard >= threshold (inclusive), exactly.

    With ``changed``, a list of businesses, only the pairs that hold one of them.
    ``n_users`` is the number of users if these are numbered by rarity.
    """
    _check_threshold(threshold)
    # Written once: the hot-user check and the self-join both read it.
    prefix = materialize(prefix_tokens(pairs_ui, threshold, histogram_buckets, n_users))
    return similar_among(materialize(exact_candidates(prefix, threshold, changed)), pairs_ui, threshold)


# ---------------------------------------------------------------- approximate


def approx_similar_businesses(
    pairs_ui: DataFrame,
    threshold: float = 0.5,
    rows_per_band: int = 3,
    bands: int = 55,
    seed: int = 42,
) -> DataFrame:
    """Pairs with Jaccard >= threshold found by seeded MinHash banding.

    Each hash is a 64-bit xxhash of (hash seed, user_id), so no user numbering
    is needed. A pair of similarity s becomes a candidate with probability
    1 - (1 - s^r)^b; with r = 3 and b = 55 a pair at 0.5 is missed with
    probability below 0.00066. Candidates are verified exactly, so a reported
    pair and its similarity are always right.
    """
    _check_threshold(threshold)
    num = rows_per_band * bands
    miss = (1.0 - threshold**rows_per_band) ** bands
    if miss > 0.001:
        raise ValueError(f"banding {bands} x {rows_per_band} misses a pair at {threshold} with p={miss:.4g}")
    seeds = [(seed * 1_000_003 + k) & 0x7FFFFFFF for k in range(num)]
    mins = [F.min(F.xxhash64(F.lit(s), F.col(USER))) for s in seeds]
    signatures = materialize(
        near_each_other(pairs_ui.select(*PAIR), rater_counts(pairs_ui), USER)
        .groupBy(BUSINESS)
        .agg(F.count(F.lit(1)).alias("n_raters"), F.array(*mins).alias("signature"))
    )
    return similar_among(materialize(sized_candidates(signatures, bands, threshold)), pairs_ui, threshold)


def approx_business_raters(reviews: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per business (mergeable, map-side)."""
    est = F.approx_count_distinct(USER, rsd=relative_error)
    return reviews.groupBy(BUSINESS).agg(F.greatest(F.lit(1), est).cast("bigint").alias("approx_raters"))


# ---------------------------------------------------------------- evaluation


def pair_precision_recall(found: DataFrame, truth: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """tp, fp, fn, precision and recall of found pairs against true pairs.

    A found pair counts as a true positive only with an equal similarity; a
    true pair found with another value is a false positive but not also a
    false negative.
    """
    f = found.select(*PAIR_KEY, F.col("similarity").alias("_fs"))
    t = truth.select(*PAIR_KEY, F.col("similarity").alias("_ts"))
    both = f.join(t, PAIR_KEY, "full_outer")
    is_tp = F.col("_fs").isNotNull() & F.col("_ts").isNotNull() & (F.abs(F.col("_fs") - F.col("_ts")) <= tolerance)
    counts = both.agg(
        F.count_if(is_tp).alias("tp"),
        F.count_if(F.col("_fs").isNotNull() & ~is_tp).alias("fp"),
        F.count_if(F.col("_fs").isNull() & F.col("_ts").isNotNull()).alias("fn"),
    )
    return counts.select(
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )


# ---------------------------------------------------------------- clusters


def connected_components(edges: DataFrame, src: str = B1, dst: str = B2) -> DataFrame:
    """Label every vertex of an undirected graph with its least reachable vertex.

    Minimum-label propagation with pointer jumping: each round a vertex takes
    the least label among itself and its neighbours, then the label of its
    label (a vertex of the same component), which halves the length of label
    chains. Rounds repeat until no label changes. Labels only ever decrease and
    stay inside the component, so the fixed point is each component's least
    vertex. Each round's labels are checkpointed, so lineage stays short and a
    lost executor replays one round only.
    """
    und = edges.select(F.col(src).alias("v"), F.col(dst).alias("w")).unionByName(
        edges.select(F.col(dst).alias("v"), F.col(src).alias("w"))
    ).distinct().checkpoint(eager=True)
    labels = (
        und.groupBy("v")
        .agg(F.least(F.min("w"), F.first("v")).alias("label"))
        .checkpoint(eager=True)
    )
    while True:
        incoming = lookup_join(
            und, labels.select(F.col("v").alias("w"), F.col("label").alias("_nl")), "w", "v"
        )
        best = incoming.groupBy("v").agg(F.min("_nl").alias("_m"))
        hop = labels.join(best, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")
        )
        jump = lookup_join(
            hop, hop.select(F.col("v").alias("label"), F.col("label").alias("_ll")), "label", "v", "left"
        ).select("v", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
        updated = jump.checkpoint(eager=True)
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "v").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def similar_business_groups(similar_pairs: DataFrame) -> DataFrame:
    """Connected clusters of the similar-pair graph, named by their least ID."""
    labels = connected_components(similar_pairs.select(*PAIR_KEY))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return lookup_join(labels, sizes, "label", "v").select(
        F.col("v").alias(BUSINESS), F.col("label").alias("group_id"), "group_size"
    )
