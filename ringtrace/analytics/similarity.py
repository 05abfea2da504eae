"""Exact user similarity search that avoids generating all user pairs for hub attributes.

Users are compared by Jaccard similarity: the size of the intersection of their attribute sets divided by
the size of the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import set_fingerprint
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, tiled_join, top_per_group, with_group_totals

_JACCARD_EXPR = "common / (size + other_size - common) AS similarity"
_PAIR_COLUMNS = ["user_id", "size", "other", "other_size"]
_CANDIDATE_ORDER = ["other_size", "other"]

# Added to counts in the pruning filters so that rounding never drops a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def _shared_user_attributes(links: DataFrame) -> DataFrame:
    """Materialize ``(user_id, size, attr, holders)`` for shared attributes.

    ``size`` is the user's total attribute count, including unshared attributes.
    """
    user_attrs = materialize(
        links.selectExpr("src AS user_id", "dst AS attr").distinct()
    )
    shared_attrs = with_group_totals(user_attrs, "attr", holders=F.count("*")).filter(
        "holders > 1"
    )
    attr_counts = user_attrs.groupBy("user_id").agg(F.count("*").alias("size"))
    return materialize(
        skew_join(shared_attrs, attr_counts, "user_id").select(
            "user_id", "size", "attr", "holders"
        )
    )


def _common_attributes(pairs: DataFrame, user_attrs: DataFrame) -> DataFrame:
    """Return one row per pair and common attribute in ``user_attrs``, probing from the smaller attribute set."""
    oriented_pairs = pairs.selectExpr(
        "*",
        "if(size <= other_size, user_id, other) AS small",
        "if(size <= other_size, other, user_id) AS large",
    )
    probes = skew_join(
        oriented_pairs, user_attrs.selectExpr("user_id AS small", "attr"), "small"
    )
    matches = skew_join(
        probes,
        user_attrs.selectExpr("user_id AS large", "attr"),
        ["large", "attr"],
        "semi",
    )
    return matches.select(*pairs.columns)


def similar_user_pairs(links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(user_a, user_b, similarity)`` for all pairs at or above ``threshold``.

    Uses prefix filtering: a pair only needs to be generated at its rarest common attribute. Its other common
    attributes are at least as frequent, so a user is joined on an attribute only if enough such attributes
    remain to reach the threshold. This prunes almost all users of a hub.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    user_attrs = _shared_user_attributes(links)
    # Bucket holder counts by powers of two so that each user has at most 64 rows in the window.
    bucketed = user_attrs.withColumn("band", F.expr("floor(log2(holders))"))
    counts = bucketed.groupBy("user_id", "band").count()
    remaining_expr = f"sum(count) OVER (PARTITION BY user_id ORDER BY band DESC) + {_ROUNDING_TOLERANCE} AS remaining"
    counts = counts.selectExpr("user_id", "band", remaining_expr)
    prefixes = materialize(
        skew_join(bucketed, counts, ["user_id", "band"]).filter(
            f"remaining >= {threshold} * size"
        )
    )

    probes = prefixes.filter(
        f"remaining >= {2 * threshold / (1 + threshold)} * size"
    ).select("attr", "user_id", "size")
    candidates = (
        tiled_join(
            probes,
            prefixes.selectExpr("attr", "user_id AS other", "size AS other_size"),
            "attr",
        )
        .filter(
            f"(size, user_id) < (other_size, other) AND size + {_ROUNDING_TOLERANCE} >= {threshold} * other_size"
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    return (
        _common_attributes(candidates, user_attrs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("common"))
        .selectExpr(
            "least(user_id, other) AS user_a",
            "greatest(user_id, other) AS user_b",
            _JACCARD_EXPR,
        )
        .filter(f"similarity >= {threshold}")
    )


def most_similar_users(
    links: DataFrame, top: int = 5, crowd: int = 32, subset_limit: int = 6
) -> DataFrame:
    """Return ``(user_id, place, other_user, common_attributes, similarity)`` for each user's ``top`` closest matches.

    Attributes with at most ``crowd`` holders are self-joined directly; the rest are hubs. Among candidates that
    share only a given number of hubs with a user, those with the fewest attributes are the most similar, so only
    they are generated. ``crowd`` and ``subset_limit`` affect performance, never the result.
    """
    user_attrs = _shared_user_attributes(links)
    rare = user_attrs.filter(f"holders <= {crowd}")
    hubs = user_attrs.filter(f"holders > {crowd}")
    pairs = rare.join(
        rare.selectExpr("attr", "user_id AS other", "size AS other_size"), "attr"
    ).filter("user_id <> other")
    pairs = materialize(pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("common")))
    hub_matches = _common_attributes(pairs.withColumn("common", F.lit(1)), hubs)
    exact_overlaps = (
        pairs.union(hub_matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("common").alias("common"))
    )

    generator = _HubCandidateGenerator(hubs, top + 1, subset_limit)
    top_k = _best(exact_overlaps.union(generator.offers_by_subset()), top)
    if generator.has_wide_profiles:
        top_k = materialize(top_k)
        cutoffs = top_k.filter(f"place = {top}").selectExpr(
            "user_id", "similarity AS floor"
        )
        top_k = _best(
            top_k.select(*_PAIR_COLUMNS, "common").union(
                generator.offers_above(cutoffs)
            ),
            top,
        )
    return top_k.selectExpr(
        "user_id",
        "place",
        "other AS other_user",
        "common AS common_attributes",
        "similarity",
    )


def _best(candidates: DataFrame, top: int) -> DataFrame:
    """Return each user's ``top`` candidates by similarity.

    A row may undercount ``common`` as long as another row for the same pair has the exact count.
    """
    scored = (
        candidates.groupBy(*_PAIR_COLUMNS)
        .agg(F.max("common").alias("common"))
        .selectExpr("*", _JACCARD_EXPR)
    )
    return top_per_group(scored, "user_id", [F.desc("similarity"), "other"], top)


class _HubCandidateGenerator:
    """Generates the ``keep`` candidates with the fewest attributes for each user and number of common hubs.

    Users with the same hub attributes share a *profile*, which is processed once. Narrow profiles are indexed by
    every subset of their attributes. Wide profiles have too many subsets and are indexed by single attributes
    only; their larger overlaps are computed only where they could still change a user's top matches.
    """

    def __init__(self, hubs: DataFrame, keep: int, subset_limit: int):
        self._keep = keep
        self._is_wide = f"profile.size > {subset_limit}"
        users = hubs.groupBy("user_id", "size").agg(
            set_fingerprint("attr").alias("profile")
        )
        users = save(users, wide=F.expr(f"count_if({self._is_wide})"))
        self._users = users.rows
        self.has_wide_profiles = users.totals["wide"] > 0
        top_users = top_per_group(
            users.rows.toDF("other", "other_size", "profile"),
            "profile",
            _CANDIDATE_ORDER,
            keep,
        )
        attrs = skew_join(
            hubs,
            top_users.filter("place = 1").selectExpr("other AS user_id", "profile"),
            "user_id",
        )
        self._contents = materialize(attrs.drop("user_id"))
        self._leaders = top_users.drop("place")

    def offers_by_subset(self) -> DataFrame:
        subsets = (
            self._contents.filter(f"NOT {self._is_wide}")
            .groupBy("profile")
            .agg(F.expr("array_sort(collect_list(attr)) AS attrs"))
            .selectExpr(
                "*", "explode(sequence(1, shiftleft(1, size(attrs)) - 1)) AS mask"
            )
            .selectExpr(
                "profile",
                "filter(attrs, (attr, position) -> bit_get(mask, position) = 1) AS subset",
            )
            .union(
                self._contents.filter(self._is_wide).selectExpr(
                    "profile", "array(attr)"
                )
            )
        )
        top_k = top_per_group(
            subsets.join(self._leaders, "profile").drop("profile"),
            "subset",
            _CANDIDATE_ORDER,
            self._keep,
        )
        return self._to_users(
            skew_join(subsets, top_k, "subset").selectExpr(
                "*", "bigint(size(subset)) AS common"
            )
        )

    def offers_above(self, cutoffs: DataFrame) -> DataFrame:
        pairs = self.promising_pairs(cutoffs).selectExpr(
            "profile", "profile.size", "partner", "partner.size"
        )
        profile_attrs = self._contents.selectExpr("profile AS user_id", "attr")
        overlaps = (
            _common_attributes(pairs.toDF(*_PAIR_COLUMNS), profile_attrs)
            .groupBy("user_id", "other")
            .count()
        )
        top_users = self._leaders.withColumnRenamed("profile", "partner")
        candidates = skew_join(
            overlaps.toDF("profile", "partner", "common"), top_users, "partner"
        )
        return self._to_users(
            top_per_group(
                candidates, ["profile", "common"], _CANDIDATE_ORDER, self._keep
            )
        )

    def promising_pairs(self, cutoffs: DataFrame) -> DataFrame:
        """Return ``(profile, partner)`` pairs that could reach the similarity cutoff (``floor``) of a profile's user.

        At least one profile in each pair is wide. A pair is generated at its rarest common attribute, where the
        profile's ``remaining`` count is an upper bound on the overlap. That count must be at least two, and it
        also bounds the size of a viable partner.
        """
        remaining_expr = "row_number() OVER (PARTITION BY profile ORDER BY holders DESC, attr) AS remaining"
        ranked = materialize(
            self._contents.selectExpr("*", remaining_expr).filter("remaining > 1")
        )
        join_key_expr = f"struct(attr, {self._is_wide} AS is_wide, floor(log2(size)) AS band) AS shelf"
        partners = ranked.selectExpr(
            join_key_expr, "profile AS partner", "size AS smallest"
        )

        bounds = self._users.join(cutoffs, "user_id", "left").groupBy("profile", "size")
        bounds = bounds.agg(F.expr("min(coalesce(floor, 1e-18)) AS floor"))
        max_partner_size = F.expr(
            f"max(remaining * (1 + 1 / floor) - size) + {_ROUNDING_TOLERANCE} AS largest"
        )
        probes = bounds.join(ranked.drop("size"), "profile").filter(
            f"remaining + {_ROUNDING_TOLERANCE} >= floor * size"
        )
        probes = probes.groupBy("profile", "attr").agg(max_partner_size)
        probes = skew_join(
            probes, partners.select("shelf.attr", "shelf").distinct(), "attr"
        )
        probes = materialize(
            probes.filter(
                f"(shelf.is_wide OR {self._is_wide}) AND pow(2, shelf.band) <= largest"
            )
        )
        return (
            tiled_join(probes, partners, "shelf")
            .filter("smallest <= largest")
            .select("profile", "partner")
            .distinct()
        )

    def _to_users(self, candidates: DataFrame) -> DataFrame:
        return (
            skew_join(self._users, candidates, "profile")
            .filter("user_id <> other")
            .select(*_PAIR_COLUMNS, "common")
        )
