"""Neighbourhood collaborative filtering with Pearson weights.

User-based: a target (u, i) is predicted from the users v who rated i,
weighted by the Pearson correlation of u's and v's ratings over the businesses
both rated, on ratings centred by each neighbour's mean.

Item-based: a target (u, i) is predicted from the businesses j that u rated,
weighted by the Pearson correlation of i's and j's ratings over the users who
rated both (at least ``min_support`` of them), on raw ratings.

Everything is demand driven: only the user pairs that some target needs, and
only the item pairs that involve a target business, are ever formed. Weights
come from one aggregate of a count and five sums per pair (map-side
combined), not from a per-target loop. What several steps read is written once,
and rows of very active users and of very popular businesses are dealt over many
tasks wherever they meet others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import (
    DEFAULT_RATING,
    RANGE_TOLERANCE,
    STAR_MAX,
    STAR_MIN,
    clamp,
    pair_sums,
    weight_from_pair_sums,
)
from starling.operators.ids import decode_ids, encode_ids, id_dictionary
from starling.operators.joins import split_join
from starling.operators.ratings import BUSINESS, PAIR, USER, business_means, means, user_means
from starling.session import materialize

B1, B2 = "business_id_1", "business_id_2"
U1, U2 = "user_id_1", "user_id_2"
ITEM_MIN_SUPPORT = 30
# A user's ratings travel as one value up to this many.
PROFILE_RATINGS = 1000
_INDEX_OF = {USER: "user_idx", BUSINESS: "business_idx"}
_ID_OF = {number: name for name, number in _INDEX_OF.items()}


class ItemModel(NamedTuple):
    """What item-based predictions need of the training ratings, made once for many sets of targets.

    ``users`` and ``businesses`` hold each ID with its number ``idx``, count ``n`` and
    ``mean``. ``ratings`` and the directed ``weights`` have numbers for IDs; ratings of
    businesses with too few raters for a neighbour are left out.
    """

    users: DataFrame
    businesses: DataFrame
    ratings: DataFrame
    weights: DataFrame


def known_targets(train: DataFrame, target_pairs: DataFrame, model: ItemModel | None = None) -> DataFrame:
    """Distinct targets whose user and business both occur in train, with n_user, the user's ratings there.

    With the ``model`` of train, targets have numbers for IDs and train is not read.
    """
    t = target_pairs.select(*PAIR).distinct()
    if model is None:
        users, businesses = user_means(train), train.select(BUSINESS).distinct()
    else:
        users, businesses = model.users.select(F.col("idx").alias(USER), "n"), model.businesses.select(F.col("idx").alias(BUSINESS))
    return t.join(users.select(USER, F.col("n").alias("n_user")), USER).join(businesses, BUSINESS)


# ---------------------------------------------------------------- item side


def item_model(train: DataFrame, min_support: int = ITEM_MIN_SUPPORT) -> ItemModel:
    """The ``ItemModel`` of the training ratings, with the weights of all business pairs."""

    def numbered(key: str) -> DataFrame:
        found = materialize(means(train, key))
        return materialize(id_dictionary(found, key).join(found, key))

    users, businesses = numbered(USER), numbered(BUSINESS)
    known = materialize(encode_ids(train.select(*PAIR, "stars"), users, businesses).withColumnsRenamed(_ID_OF))
    ratings = materialize(_popular(known, min_support))
    return ItemModel(users, businesses, ratings, item_neighbour_weights(ratings, ratings, min_support))


def business_coratings(train: DataFrame) -> DataFrame:
    """(business_id_1 < business_id_2, user, x, y) for every user who rated both."""
    left = train.select(USER, F.col(BUSINESS).alias(B1), F.col("stars").alias("x"))
    right = train.select(USER, F.col(BUSINESS).alias(B2), F.col("stars").alias("y"))
    return split_join(left, right, USER, F.col(B1) < F.col(B2)).select(B1, B2, USER, "x", "y")


def filter_min_support(weights: DataFrame, min_support: int) -> DataFrame:
    """Pairs with at least ``min_support`` co-ratings (applied after the aggregate)."""
    return weights.where(F.col("support") >= F.lit(min_support))


def _popular(train: DataFrame, min_support: int) -> DataFrame:
    """Train rows of businesses with at least min_support raters.

    A pair's support cannot exceed either business's rater count, so this
    pre-filter loses nothing.
    """
    counts = train.groupBy(BUSINESS).agg(F.count(F.lit(1)).alias("_n"))
    return train.join(counts.where(F.col("_n") >= min_support).select(BUSINESS), BUSINESS)


def business_pearson_weights(train: DataFrame, min_support: int = ITEM_MIN_SUPPORT) -> DataFrame:
    """Pearson weight of every business pair with at least min_support co-raters."""
    popular = materialize(_popular(train.select(*PAIR, "stars"), min_support))
    left = popular.select(USER, F.col(BUSINESS).alias(B1), F.col("stars").alias("x"))
    right = popular.select(USER, F.col(BUSINESS).alias(B2), F.col("stars").alias("y"))
    co = split_join(left, right, USER, F.col(B1) < F.col(B2))
    sums = filter_min_support(co.groupBy(B1, B2).agg(*pair_sums()), min_support)
    return sums.select(B1, B2, "support", weight_from_pair_sums().alias("weight"))


def item_neighbour_weights(
    train: DataFrame, target_businesses: DataFrame, min_support: int = ITEM_MIN_SUPPORT
) -> DataFrame:
    """Directed weights w(i, j) for target businesses i, the pair (i, i) included."""
    popular = materialize(_popular(train.select(*PAIR, "stars"), min_support))
    left = popular.join(target_businesses.select(BUSINESS).distinct(), BUSINESS).select(
        USER, F.col(BUSINESS).alias("_i"), F.col("stars").alias("x")
    )
    right = popular.select(USER, F.col(BUSINESS).alias("_j"), F.col("stars").alias("y"))
    co = split_join(left, right, USER)
    sums = filter_min_support(co.groupBy("_i", "_j").agg(*pair_sums()), min_support)
    return sums.select("_i", "_j", weight_from_pair_sums().alias("_w"))


def item_cf_scores(
    train: DataFrame,
    target_pairs: DataFrame,
    min_support: int = ITEM_MIN_SUPPORT,
    weights: DataFrame | None = None,
    model: ItemModel | None = None,
) -> DataFrame:
    """n_neighbours, num = sum w(i,j) * r(u,j) and den = sum |w(i,j)| per known target.

    ``weights`` may bring the directed weights (_i, _j, _w) of ``train`` along, and
    ``model`` all that scores need of it. Without weights, IDs are replaced by numbers
    while ratings and businesses meet.
    """
    if model is not None:
        targets = encode_ids(target_pairs.select(*PAIR).distinct(), model.users, model.businesses).withColumnsRenamed(_ID_OF)
        known = materialize(known_targets(train, targets, model))
        scores = weighted_item_scores(model.ratings, known, model.weights)
        return decode_ids(scores.withColumnsRenamed(_INDEX_OF), model.users, model.businesses)
    if weights is not None:
        # Ratings of businesses without a neighbour count in no score.
        near = materialize(train.join(weights.select(F.col("_j").alias(BUSINESS)).distinct(), BUSINESS))
        return weighted_item_scores(near, materialize(known_targets(train, target_pairs)), weights)
    ratings, targets, users, businesses = numbered_ratings(train, target_pairs)
    known = materialize(known_targets(ratings, targets))
    weights = item_neighbour_weights(ratings, known.select(BUSINESS), min_support)
    return decode_ids(weighted_item_scores(ratings, known, weights).withColumnsRenamed(_INDEX_OF), users, businesses)


def weighted_item_scores(train: DataFrame, known: DataFrame, weights: DataFrame) -> DataFrame:
    """The sums of ``item_cf_scores`` for known targets, with IDs of any type."""
    history = train.select(USER, F.col(BUSINESS).alias("_j"), F.col("stars").alias("_r"))
    # A very active user's history is spread over sub-keys; their targets are copied.
    rows = split_join(history, known.select(USER, F.col(BUSINESS).alias("_i")), USER).join(weights, ["_i", "_j"])
    sums = rows.groupBy(USER, F.col("_i").alias(BUSINESS)).agg(
        F.count(F.lit(1)).alias("n_neighbours"),
        F.sum(F.col("_w") * F.col("_r")).alias("num"),
        F.sum(F.abs(F.col("_w"))).alias("den"),
    )
    return _with_empty_scores(known, sums)


def _with_empty_scores(known: DataFrame, sums: DataFrame) -> DataFrame:
    return known.join(sums, PAIR, "left").select(
        *PAIR,
        F.coalesce(F.col("n_neighbours"), F.lit(0)).cast("bigint").alias("n_neighbours"),
        F.coalesce(F.col("num"), F.lit(0.0)).alias("num"),
        F.coalesce(F.col("den"), F.lit(0.0)).alias("den"),
    )


# ---------------------------------------------------------------- user side


def reachable_targets(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Known targets (u, i) with n_user, n_business, own and wide.

    own is u's rating of i, if any. A target is wide if i has more raters than all
    other businesses of u together, counted once each.
    """
    known = known_targets(train, target_pairs)
    sizes = train.groupBy(BUSINESS).agg(F.count(F.lit(1)).alias("n_business"))
    rated = train.select(*PAIR).join(sizes, BUSINESS)
    reach = rated.groupBy(USER).agg(F.sum("n_business").alias("_reach"))
    sized = known.join(sizes, BUSINESS).join(reach, USER)
    own = sized.join(train.select(*PAIR, F.col("stars").alias("own")), PAIR, "left")
    others = F.col("_reach") - F.when(F.col("own").isNull(), 0).otherwise(F.col("n_business"))
    return own.select(*PAIR, "n_user", "n_business", "own", (others < F.col("n_business")).alias("wide"))


def user_neighbour_rows(train: DataFrame, known: DataFrame) -> DataFrame:
    """(u, i, v, n_user, n_v, deviation) for each target (u, i) of ``reachable_targets`` and raters v of i.

    The deviation is v's rating of i less v's mean. Counts and means are attached
    to the ratings, before these are copied to the targets that need them.
    A wide target does not meet all raters of i, only those who share another
    business with u; the rest have i alone in common with u, or nothing.
    """
    rated = train.select(*PAIR, "stars").join(user_means(train), USER)
    raters = rated.select(
        F.col(USER).alias("_v"), BUSINESS, F.col("n").alias("n_v"), (F.col("stars") - F.col("mean")).alias("deviation")
    )
    columns = [USER, BUSINESS, "_v", "n_user", "n_v", "deviation"]
    wide = known.where("wide").select(*PAIR, "n_user")
    near = split_join(raters, known.where("NOT wide").select(*PAIR, "n_user"), BUSINESS).select(*columns)
    if wide.isEmpty():
        return near
    shared = train.select(USER, F.col(BUSINESS).alias("_j"))
    through = materialize(split_join(shared, wide, USER, F.col("_j") != F.col(BUSINESS)))
    met = split_join(through, train.select(F.col(USER).alias("_v"), F.col(BUSINESS).alias("_j")), "_j")
    found = met.select(*PAIR, "_v", "n_user").distinct().join(raters, ["_v", BUSINESS])
    return near.unionByName(found.select(*columns))


def user_coratings(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Co-rated businesses of every (target user, neighbour) pair that some target needs.

    IDs are replaced by numbers while ratings and neighbours meet.
    """
    ratings, targets, users, businesses = numbered_ratings(train, target_pairs)
    rows, single = numbered_coratings(ratings, targets, users, businesses)
    named = _named_coratings(rows, users, businesses)
    return named if single is None else named.unionByName(single)


def numbered_coratings(
    train: DataFrame, target_pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``user_coratings`` in two parts, for ratings and targets with numbers for IDs.

    The second part, already with IDs, has the pairs that share nothing but a wide target's business.
    """
    known = materialize(reachable_targets(train, target_pairs))
    neighbours = materialize(user_neighbour_rows(train, known))
    return aligned_ratings(train, neighbours), single_coratings(train, known, neighbours, users, businesses)


def single_coratings(
    train: DataFrame, known: DataFrame, neighbours: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame | None:
    """The one co-rated business of users who share only a wide target's business with its user.

    These are most raters of a very popular business, for each of its targets whose user
    rated it too. So each rater is sent once, with the users to leave out, and meets
    the targets where the rows are used.
    """
    own = materialize(known.where("wide AND own IS NOT NULL").select(*PAIR, "own"))
    if own.isEmpty():
        return None
    met = neighbours.select(*PAIR, "_v").join(own.select(*PAIR), PAIR).groupBy("_v", BUSINESS).agg(F.collect_list(USER).alias("_met"))
    raters = train.join(own.select(BUSINESS).distinct(), BUSINESS).select(F.col(USER).alias("_v"), BUSINESS, F.col("stars").alias("y"))
    names = users.select(F.col("idx").alias("_v"), F.col(USER).alias(U2))
    raters = materialize(raters.join(met, ["_v", BUSINESS], "left").join(names, "_v").select(BUSINESS, U2, "y", "_met"))
    targets = own.join(users.select(F.col("idx").alias(USER), F.col(USER).alias(U1)), USER)
    targets = targets.join(businesses.select(F.col("idx").alias(BUSINESS), F.col(BUSINESS).alias("_name")), BUSINESS)
    left = F.col("_met").isNull() | ~F.array_contains("_met", F.col(USER))
    rows = split_join(raters, targets.withColumnRenamed("own", "x"), BUSINESS, left)
    return rows.select(U1, U2, F.col("_name").alias(BUSINESS), "x", "y")


def numbered_ratings(
    train: DataFrame, target_pairs: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Ratings and known targets with numbers for IDs, and the users and businesses of the numbers."""
    users, businesses = id_dictionary(train, USER), id_dictionary(train, BUSINESS)
    ratings = materialize(encode_ids(train.select(*PAIR, "stars"), users, businesses).withColumnsRenamed(_ID_OF))
    targets = encode_ids(target_pairs.select(*PAIR).distinct(), users, businesses).withColumnsRenamed(_ID_OF)
    return ratings, targets, users, businesses


def _named_coratings(rows: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Co-rated businesses with the IDs that belong to their numbers."""
    for column, ids, name in ((U1, users, USER), (BUSINESS, businesses, BUSINESS), (U2, users, USER)):
        names = ids.select(F.col("idx").alias("_idx"), F.col(name).alias(column))
        rows = rows.withColumnRenamed(column, "_idx").join(names, "_idx").drop("_idx")
    return rows.select(U1, U2, BUSINESS, "x", "y")


def aligned_ratings(train: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Ratings x and y of every business that both a target user and a neighbour rated.

    The ratings of whichever user has fewer are sent to the other's. They travel
    as one value for a pair of users, or as rows of their own if the other user
    has more than PROFILE_RATINGS.
    """
    u, v = F.col(USER), F.col("_v")
    first_small = F.col("n_user") <= F.col("n_v")
    pairs = neighbours.select(USER, "_v", "n_user", "n_v").distinct().select(
        first_small.alias("_first"),
        F.when(first_small, u).otherwise(v).alias("_s"),
        F.when(first_small, v).otherwise(u).alias("_o"),
        (F.greatest("n_user", "n_v") > PROFILE_RATINGS).alias("_long"),
    )
    rows = _ratings_in_profiles(train, pairs.where("NOT _long"))
    if not neighbours.where(F.greatest("n_user", "n_v") > PROFILE_RATINGS).isEmpty():
        small_side = train.select(F.col(USER).alias("_s"), BUSINESS, F.col("stars").alias("_rs"))
        other_side = train.select(F.col(USER).alias("_o"), BUSINESS, F.col("stars").alias("_ro"))
        long = split_join(pairs.where("_long").drop("_long"), small_side, "_s").join(other_side, ["_o", BUSINESS])
        rows = rows.unionByName(long)
    first = F.col("_first")
    return rows.select(
        F.when(first, F.col("_s")).otherwise(F.col("_o")).alias(U1),
        F.when(first, F.col("_o")).otherwise(F.col("_s")).alias(U2),
        BUSINESS,
        F.when(first, F.col("_rs")).otherwise(F.col("_ro")).alias("x"),
        F.when(first, F.col("_ro")).otherwise(F.col("_rs")).alias("y"),
    )


def _ratings_in_profiles(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """(_first, _s, _o, business, _rs, _ro) of the businesses that users _s and _o both rated."""
    sizes = user_means(train).where(F.col("n") <= PROFILE_RATINGS).select(USER)
    rating = F.struct(BUSINESS, "stars")
    profiles = train.join(sizes, USER).groupBy(USER).agg(F.collect_list(rating).alias("_p"))
    profiles = materialize(profiles.select(USER, F.col(f"_p.{BUSINESS}").alias("_b"), F.col("_p.stars").alias("_r")))
    small, other = (profiles.toDF(side, f"_b{side}", f"_r{side}") for side in ("_s", "_o"))
    met = pairs.select("_first", "_s", "_o").join(small, "_s").join(other, "_o")
    shared = met.select("*", F.explode(F.array_intersect("_b_s", "_b_o")).alias(BUSINESS))

    def stars(side: str) -> F.Column:
        return F.element_at(f"_r{side}", F.array_position(f"_b{side}", F.col(BUSINESS)).cast("int"))

    return shared.select("_first", "_s", "_o", BUSINESS, stars("_s").alias("_rs"), stars("_o").alias("_ro"))


def user_pearson_weights(coratings: DataFrame) -> DataFrame:
    """Pearson weight and support of every needed user pair (no minimum support).

    Most pairs share few businesses, so their ratings travel as they are: sums made
    beforehand would be wider and hardly fewer.
    """
    sums = coratings.select(U1, U2, "x", "y").repartition(U1, U2).groupBy(U1, U2).agg(*pair_sums())
    return sums.select(U1, U2, "support", weight_from_pair_sums().alias("weight"))


def needed_user_weights(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """The weights of ``user_pearson_weights`` for all rows of ``user_coratings``.

    A pair with a single business in common has constant ratings, so it weighs 0.
    """
    ratings, targets, users, businesses = numbered_ratings(train, target_pairs)
    rows, single = numbered_coratings(ratings, targets, users, businesses)
    found = user_pearson_weights(rows)
    for column in (U1, U2):
        names = users.select(F.col("idx").alias("_idx"), F.col(USER).alias(column))
        found = found.withColumnRenamed(column, "_idx").join(names, "_idx").drop("_idx")
    found = found.select(U1, U2, "support", "weight")
    if single is None:
        return found
    return found.unionByName(single.select(U1, U2, F.lit(1).cast("long").alias("support"), F.lit(0.0).alias("weight")))


def user_cf_scores(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """n_neighbours, num = sum w(u,v) * (r(v,i) - mean(v)), den = sum |w(u,v)|.

    IDs are replaced by numbers while ratings and neighbours meet.
    """
    ratings, targets, users, businesses = numbered_ratings(train, target_pairs)
    return decode_ids(numbered_user_cf_scores(ratings, targets).withColumnsRenamed(_INDEX_OF), users, businesses)


def numbered_user_cf_scores(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """The scores of ``user_cf_scores`` for IDs of any type."""
    known = materialize(reachable_targets(train, target_pairs))
    neighbours = materialize(user_neighbour_rows(train, known))
    weights = user_pearson_weights(aligned_ratings(train, neighbours)).select(
        F.col(U1).alias(USER), F.col(U2).alias("_v"), F.col("weight").alias("_w")
    )
    rows = neighbours.join(weights, [USER, "_v"])
    sums = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_neighbours"),
        F.sum(F.col("_w") * F.col("deviation")).alias("num"),
        F.sum(F.abs(F.col("_w"))).alias("den"),
    )
    # All raters of i are neighbours of a user who rated i. Those with nothing else in common weigh 0.
    every = known.where("wide AND own IS NOT NULL").select(*PAIR, F.col("n_business").alias("_all"))
    scores = _with_empty_scores(known, sums).join(every, PAIR, "left")
    return scores.withColumn("n_neighbours", F.coalesce("_all", "n_neighbours")).drop("_all")


# ---------------------------------------------------------------- predictions


def _choose(
    base_missing: F.Column, fallback: F.Column, raw: F.Column, usable: F.Column
) -> tuple[F.Column, F.Column]:
    in_range = (raw >= F.lit(STAR_MIN - RANGE_TOLERANCE)) & (raw <= F.lit(STAR_MAX + RANGE_TOLERANCE))
    model_ok = usable & in_range
    prediction = (
        F.when(base_missing, F.lit(DEFAULT_RATING))
        .when(model_ok, clamp(raw))
        .otherwise(fallback)
    )
    source = F.when(base_missing, F.lit("default")).when(model_ok, F.lit("model")).otherwise(F.lit("mean"))
    return prediction, source


def _usable(scores_present: F.Column) -> F.Column:
    return (
        scores_present
        & (F.col("n_neighbours") > 0)
        & (F.abs(F.col("num")) > F.lit(RANGE_TOLERANCE))
        & (F.col("den") != F.lit(0.0))
    )


def predict_user_cf(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """User-based prediction and its source for every distinct target.

    Unseen user: 3.0 ('default'). Unseen business, no neighbour, a zero
    numerator or denominator, or a raw score outside the star range: the
    user's mean ('mean', not clamped). Otherwise mean(u) + num/den, clamped
    ('model').
    """
    t = target_pairs.select(*PAIR).distinct()
    um = user_means(train).select(USER, F.col("mean").alias("_mu"))
    scores = user_cf_scores(train, t)
    joined = t.join(um, USER, "left").join(scores, PAIR, "left")
    raw = F.col("_mu") + F.try_divide(F.col("num"), F.col("den"))
    prediction, source = _choose(
        F.col("_mu").isNull(), F.col("_mu"), raw, _usable(F.col("n_neighbours").isNotNull())
    )
    return joined.select(*PAIR, prediction.alias("prediction"), source.alias("source"))


def predict_item_cf(
    train: DataFrame,
    target_pairs: DataFrame,
    min_support: int = ITEM_MIN_SUPPORT,
    weights: DataFrame | None = None,
    model: ItemModel | None = None,
) -> DataFrame:
    """Item-based prediction and its source for every distinct target.

    Unseen business: 3.0 ('default'). Unseen user, no neighbour, a zero
    numerator or denominator, or a raw score outside the star range: the
    business's mean ('mean', not clamped). Otherwise num/den, clamped ('model').
    With the ``model`` of train (see ``item_model``), train itself is not read.
    """
    t = target_pairs.select(*PAIR).distinct()
    bm = (business_means(train) if model is None else model.businesses).select(BUSINESS, F.col("mean").alias("_mi"))
    scores = item_cf_scores(train, t, min_support, weights, model)
    joined = t.join(bm, BUSINESS, "left").join(scores, PAIR, "left")
    raw = F.try_divide(F.col("num"), F.col("den"))
    prediction, source = _choose(
        F.col("_mi").isNull(), F.col("_mi"), raw, _usable(F.col("n_neighbours").isNotNull())
    )
    return joined.select(*PAIR, prediction.alias("prediction"), source.alias("source"))
