"""Unsupervised probabilistic record linkage between feed A accounts and feed B customers.

Implements the Fellegi-Sunter model ("A theory for record linkage"). Each field of a pair gets a
comparison level: same, near, different or missing. Each level's probability among true matches (m)
is estimated by expectation maximisation and compared with its probability by chance (u). For exact
agreement, u is the value's term frequency, so placeholder values carry almost no weight. For the
other levels, u is estimated from randomly sampled pairs.

Candidate pairs share two leading blocking keys (`LEADING_CLUES`). Instead of being cross joined,
oversized blocks are searched for pairs that share further blocking keys, fuzzy match on an
identifying field, or have no conflicting identifying field. The fitted model gives an upper bound
on the odds of the remaining pairs, which are scored wherever that bound allows a match. No matches
are therefore lost because of block size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.text import normalise_email, normalise_name, normalise_phone
from hubweave.identity.matching import PAIR, get_feed_a_parties, get_feed_b_parties
from hubweave.operators.blocking import generate_blocked_pairs
from hubweave.operators.rows import union_all
from hubweave.operators.similarity import find_similar_texts
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.session import run_in_parallel
from hubweave.sources.feeds import ACCOUNT_KEY, Feeds
from hubweave.sources.files import ManagedFolder, create_scratch_folder

log = logging.getLogger(__name__)

IDENTIFYING = ["email", "phone", "fax", "company", "street", "person"]
FIELDS = [*IDENTIFYING, "street2", "zip", "city", "state", "country"]

LEADING_CLUES = [
    "email",
    "phone",
    "fax",
    "company",
    "street",
    "outer_names",
    "namesake_in_area",
]
CLUES = [*LEADING_CLUES, *(field for field in FIELDS if field not in LEADING_CLUES)]

SAME, NEAR, DIFFERENT, MISSING = LEVELS = range(4)
NEAR_EDITS = 2
# A value shared by more distinct records than this is assumed not to identify a single party.
PRIVATE_HOLDERS = 8

MIN_PROBABILITY = 0.5
MAX_ITERATIONS = 100
TOLERANCE = 0.01


@dataclass(frozen=True, eq=False)
class LinkageModel:
    """Prior log odds that a random pair matches, and match weights by field and level."""

    prior: float
    weights: np.ndarray

    def probability(self) -> Column:
        """Return a pair's match probability from its `levels` and `rarity` columns."""
        levels = F.col("levels")
        match_weight = sum(
            F.lit(row.tolist())[levels[i]] for i, row in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-(self.prior + match_weight + F.col("rarity"))))


def link_parties(
    feeds: Feeds,
    min_probability: float = MIN_PROBABILITY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return account-customer pairs with a `match_probability` of at least `min_probability`.

    A threshold of 0 returns all candidates, i.e. every pair scored under the default threshold.
    """
    accounts = get_feed_a_parties(feeds).withColumnsRenamed(
        {"add1": "address1", "add2": "address2"}
    )
    accounts = accounts.withColumn("contact", F.concat_ws(" ", "fname", "lname"))
    customers = get_feed_b_parties(feeds).withColumnRenamed("name", "company")
    spark = accounts.sparkSession
    work = create_scratch_folder(spark, "linkage")
    records = _normalise_records(accounts, ACCOUNT_KEY), _normalise_records(
        customers, ["customer"]
    )
    (left_records, _), (right_records, _) = run_in_parallel(
        spark, [partial(work.materialize, r) for r in records]
    )

    # Deduplicate records with identical fields into profiles so they are compared only once.
    profiles, metrics = work.materialize(
        _build_profiles(left_records, right_records), left=F.count_if("is_left")
    )
    sizes = metrics["left"], metrics["rows"] - metrics["left"]
    left = _select_side(profiles, "left")
    right = _select_side(profiles, "right")

    def build_comparisons(pairs: DataFrame) -> DataFrame:
        pairs, _ = work.materialize(pairs.toDF("left_id", "right_id").distinct())
        hot_keys = HotKeys(pairs, ["left_id"], ["right_id"])
        for side_df, join_key in ((left, "left_id"), (right, "right_id")):
            pairs = skew_join(pairs, side_df, [join_key], hot=hot_keys)
        return work.materialize(_compare_pairs(pairs, metrics["rows"]))[0]

    pairs, oversized_blocks = _generate_candidates(profiles, work)
    candidates = build_comparisons(pairs)
    random_pairs = _compare_pairs(
        _sample_random_pairs(left, right, max(*sizes, 1)), metrics["rows"]
    )
    model = fit_linkage(candidates, random_pairs, sizes[0] * sizes[1], max_iterations)
    if oversized_blocks:
        threshold = min_probability or MIN_PROBABILITY
        remaining = _find_remaining_viable_pairs(
            union_all(oversized_blocks), left, metrics["rows"], model, threshold, work
        )
        candidates = candidates.unionByName(build_comparisons(remaining))

    hot_keys = HotKeys(candidates, ["left_id"], ["right_id"])
    matches = candidates.withColumn("match_probability", model.probability())
    matches = matches.filter(F.col("match_probability") >= min_probability)
    for df, keys, id_col in (
        (right_records, ["customer"], "right_id"),
        (left_records, ACCOUNT_KEY, "left_id"),
    ):
        record_keys = df.select(*keys, F.col("profile").alias(id_col))
        matches = skew_join(record_keys, matches, [id_col], lookup_hot=hot_keys)
    return matches.groupBy(PAIR).agg(
        F.max("match_probability").alias("match_probability")
    )


def fit_linkage(
    candidates: DataFrame,
    random_pairs: DataFrame,
    total_pairs: int,
    max_iterations: int,
) -> LinkageModel:
    """Fit the model by expectation maximisation until all weights change by less than `TOLERANCE`.

    Logs a warning if it has not converged after `max_iterations`. Non-candidate pairs count as
    non-matches, and missing fields have zero weight.
    """
    u_probs = _smoothed_level_probabilities(
        _sum_weights_by_level(random_pairs, F.lit(1.0))
    )
    u_probs[:, SAME] = 1
    model = LinkageModel(
        -np.log1p(total_pairs) / 2, np.zeros((len(FIELDS), len(LEVELS)))
    )
    with create_scratch_folder(candidates.sparkSession, "patterns") as work:
        patterns = candidates.groupBy(
            "levels", F.round("rarity", 1).alias("rarity")
        ).count()
        patterns, _ = work.materialize(patterns)
        for _ in range(max_iterations):
            totals = _sum_weights_by_level(
                patterns, F.col("count") * model.probability()
            )
            expected_matches, previous_model = totals[0].sum(), model
            model = LinkageModel(
                float(
                    np.log(
                        (expected_matches + 0.5)
                        / (total_pairs - expected_matches + 0.5)
                    )
                ),
                np.pad(
                    np.log(_smoothed_level_probabilities(totals) / u_probs),
                    ((0, 0), (0, 1)),
                ),
            )
            if np.abs(model.weights - previous_model.weights).max() < TOLERANCE:
                return model
    log.warning(
        "the linkage model has not converged after %d iterations", max_iterations
    )
    return model


def learn_customer_linkage(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Find probable matches between accounts and customers using all contact fields."""
    return link_parties(
        Feeds.from_folder(spark, data_dir), max_iterations=max_iterations
    )


def _normalise_records(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return distinct records with `keys`, normalised `fields` and their hash as `profile`."""
    first_and_last = (F.substring_index(F.trim("contact"), " ", end) for end in (1, -1))
    fields = {
        "email": normalise_email("email"),
        "phone": normalise_phone("phone"),
        "fax": normalise_phone("fax"),
        "street": normalise_name("address1"),
        "street2": normalise_name("address2"),
        "person": normalise_name("contact"),
        "outer_names": normalise_name(F.concat(*first_and_last)),
    }
    fields |= {name: normalise_name(name) for name in FIELDS if name not in fields}
    fields_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    records = rows.select(*keys, fields_struct.alias("fields")).distinct()
    return records.withColumn("profile", F.unhex(F.md5(F.to_json("fields"))))


def _build_profiles(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Return each side's distinct profiles, with value counts across both sides in `holders`."""
    profiles = union_all(
        records.select("profile", F.lit(is_left).alias("is_left"), "fields").distinct()
        for is_left, records in ((True, ours), (False, theirs))
    )
    exploded = F.posexplode(F.array(*(f"fields.{field}" for field in FIELDS)))
    values = profiles.select(
        "profile", "is_left", exploded.alias("field", "value")
    ).dropna()
    counts = values.groupBy("field", "value").count().hint("merge")
    # Matching values have the same count on both sides, so only the left side needs it.
    left_counts = skew_join(values.filter("is_left"), counts, ["field", "value"])
    frequencies = F.map_from_entries(F.collect_list(F.struct("field", "count"))).alias(
        "holders"
    )
    join_keys = ["profile", "is_left"]
    return profiles.join(
        left_counts.groupBy(join_keys).agg(frequencies), join_keys, "left"
    )


def _select_side(profiles: DataFrame, side: str) -> DataFrame:
    profile_struct = F.struct("fields.*", "holders").alias(side)
    side_df = profiles.filter(F.col("is_left") == (side == "left"))
    return side_df.select(F.col("profile").alias(f"{side}_id"), profile_struct)


def _generate_candidates(
    profiles: DataFrame, work: ManagedFolder
) -> tuple[DataFrame, list[DataFrame]]:
    """Return candidate pairs for training, and the rows of oversized blocks on 2, 3, ... keys."""
    zip_soundex = F.concat("fields.zip", F.soundex("fields.outer_names")).alias(
        "namesake_in_area"
    )
    blocking_keys = F.array(
        *(F.when(F.isnotnull(key), F.xxhash64(key)) for key in CLUES)
    )
    rows = profiles.select("profile", "is_left", "fields.*", zip_soundex).select(
        F.col("profile").alias("item"),
        "is_left",
        blocking_keys.alias("clues"),
        F.lit(-1).alias("last"),
        F.lit(0).alias("used"),
        F.lit(0).alias("block"),
        F.lit(True).alias("divisible"),
    )
    oversized_blocks = []

    def split_oversized(oversized_df: DataFrame) -> DataFrame:
        oversized_blocks.append(oversized_df)
        return _refine_blocks(oversized_df)

    block_by_leading_key = partial(_refine_blocks, clues=len(LEADING_CLUES))
    pairs = [
        generate_blocked_pairs(
            block_by_leading_key(block_by_leading_key(rows)), split_oversized
        )
    ]
    if oversized_blocks:
        searches = partial(_find_fuzzy_pairs, profiles), _find_non_conflicting_pairs
        pairs += run_in_parallel(
            rows.sparkSession, [partial(s, oversized_blocks[0], work) for s in searches]
        )
    return union_all(pairs), oversized_blocks


def _refine_blocks(rows: DataFrame, clues: int = len(CLUES)) -> DataFrame:
    """Split blocks on each blocking key after the `last` one used, so no combination repeats."""
    exploded = rows.select(
        "*", F.posexplode(F.slice("clues", 1, clues)).alias("next", "clue")
    )
    eligible = exploded.filter((F.col("next") > F.col("last")) & F.isnotnull("clue"))
    updates = {"block": F.xxhash64("block", "next", "clue"), "last": F.col("next")}
    updates["used"] = F.col("used") + F.call_function(
        "shiftleft", F.lit(1), F.col("next")
    )
    return eligible.withColumns(updates).select(rows.columns)


def _find_fuzzy_pairs(
    profiles: DataFrame, crowds: DataFrame, work: ManagedFolder
) -> DataFrame:
    """Find pairs within a block that have an identifying field at edit distance 1 or 2."""
    texts = F.array(*(f"fields.{field}" for field in [*IDENTIFYING, "outer_names"]))
    profiles = profiles.withColumnRenamed("profile", "item").hint("merge")
    values = crowds.join(profiles, ["item", "is_left"])
    values = values.select("*", F.posexplode(texts).alias("field", "text"))
    values = values.select(
        "item", "is_left", F.xxhash64("block", "field").alias("block"), "text"
    )
    values, _ = work.materialize(values.filter(_is_fuzzy_matchable(F.col("text"))))
    left = values.filter("is_left")
    right = values.filter(~F.col("is_left"))
    pairs = find_similar_texts(left, right, "block", "text").filter(
        F.col("distance") > 0
    )
    for side, side_df in (("left", left), ("right", right)):
        join_keys = ["block", f"{side}_text"]
        pairs, _ = work.materialize(pairs)
        profile_texts = side_df.select("item", "block", "text").toDF(side, *join_keys)
        pairs = skew_join(
            profile_texts, pairs, join_keys, lookup_hot=HotKeys(pairs, join_keys)
        )
    return pairs.select("left", "right")


def _find_non_conflicting_pairs(crowds: DataFrame, work: ManagedFolder) -> DataFrame:
    """Find pairs within a block that agree on every identifying field present on both sides."""
    rows = _expand_null_patterns(crowds, IDENTIFYING)
    null_masks = F.array("gaps", "their_gaps")
    null_masks = F.when(F.col("is_left"), null_masks).otherwise(F.reverse(null_masks))

    def hash_block(person_field: str) -> Column:
        keys = {field: _blocking_key(field) for field in IDENTIFYING} | {
            "person": _blocking_key(person_field)
        }
        common_keys = (F.when(~_is_missing(field), key) for field, key in keys.items())
        return F.xxhash64("block", null_masks, *common_keys)

    blocks = F.explode(
        F.array_distinct(F.array(hash_block("person"), hash_block("outer_names")))
    )
    return _join_within_blocks(
        work.materialize(rows.select("item", "is_left", blocks.alias("block")))[0]
    )


def _find_remaining_viable_pairs(
    crowds: DataFrame,
    left: DataFrame,
    profiles: int,
    model: LinkageModel,
    threshold: float,
    work: ManagedFolder,
) -> DataFrame:
    """Join each left row to its block's right rows if an unscored pair could reach `threshold`.

    An unscored pair has a conflicting identifying field and belongs to the oversized block for
    exactly the keys it agrees on. That block determines its exact matches and `rarity`. The upper
    bound assumes the best possible level for every other field.
    """

    def get_best_level(field: str) -> Column:
        weights = model.weights[FIELDS.index(field)]
        level = F.when(_has_key_bit("used", field), SAME).when(
            _is_missing(field), MISSING
        )
        if weights[NEAR] > weights[DIFFERENT]:
            if field == "person":
                level = level.when(_has_key_bit("used", "outer_names"), NEAR)
            elif field not in IDENTIFYING:
                level = level.when(_is_fuzzy_matchable(F.col(f"left.{field}")), NEAR)
        return level.otherwise(DIFFERENT)

    rows = (
        _expand_null_patterns(crowds, FIELDS)
        .filter("is_left")
        .withColumnRenamed("item", "left_id")
    )
    levels = F.array(*map(get_best_level, FIELDS)).alias("levels")
    best_case = rows.join(left.hint("merge"), "left_id")
    best_case, _ = work.materialize(
        best_case.select("left_id", "block", levels, "left.holders")
    )
    best_case = best_case.withColumn(
        "rarity", _rarity(profiles, contradicted=F.lit(True))
    )
    viable = best_case.filter(model.probability() >= threshold)
    viable = viable.select(
        F.col("left_id").alias("item"), F.lit(True).alias("is_left"), "block"
    )
    viable, _ = work.materialize(viable.distinct())
    return _join_within_blocks(
        viable.union(crowds.filter(~F.col("is_left")).select(viable.columns))
    )


def _expand_null_patterns(crowds: DataFrame, fields: list[str]) -> DataFrame:
    """Add a bitmask of each row's null `fields` as `gaps`, and emit one row per `their_gaps`.

    `their_gaps` takes each distinct null mask found on the other side of the row's block.
    """
    null_mask = sum(
        _blocking_key(field).isNull().cast("int") * 2 ** CLUES.index(field)
        for field in fields
    )
    other_masks = crowds.select(
        "block", (~F.col("is_left")).alias("is_left"), null_mask.alias("their_gaps")
    )
    other_masks = other_masks.distinct().hint("merge")
    return skew_join(
        crowds.withColumn("gaps", null_mask), other_masks, ["block", "is_left"]
    )


def _join_within_blocks(rows: DataFrame) -> DataFrame:
    left, right = (
        rows.filter(side_filter).select("block", F.col("item").alias(name))
        for name, side_filter in (
            ("left", F.col("is_left")),
            ("right", ~F.col("is_left")),
        )
    )
    return skew_join(left, right, ["block"], lookup_hot=HotKeys(right, ["block"])).drop(
        "block"
    )


def _blocking_key(name: str) -> Column:
    return F.col("clues")[CLUES.index(name)]


def _has_key_bit(bits: str, key_name: str) -> Column:
    """Check whether a blocking key's bit is set in the bitmask column `bits`."""
    return F.col(bits).bitwiseAND(2 ** CLUES.index(key_name)) != 0


def _is_missing(field: str) -> Column:
    return _has_key_bit("gaps", field) | _has_key_bit("their_gaps", field)


def _sample_random_pairs(left: DataFrame, right: DataFrame, slots: int) -> DataFrame:
    """Sample about one pair per profile by joining on `slots` hash buckets."""
    left_bucket, right_bucket = (
        F.pmod(F.xxhash64(F.lit(id_col), id_col), F.lit(slots))
        for id_col in ("left_id", "right_id")
    )
    return left.join(right, left_bucket == right_bucket)


def _compare_pairs(pairs: DataFrame, profiles: int) -> DataFrame:
    """Return each pair's comparison `levels` and its term frequency adjustment as `rarity`."""
    levels = F.array(*map(_comparison_level, FIELDS)).alias("levels")
    comparisons = pairs.select("left_id", "right_id", levels, "left.holders")
    has_conflict = F.array_contains(F.slice("levels", 1, len(IDENTIFYING)), DIFFERENT)
    return comparisons.withColumn("rarity", _rarity(profiles, has_conflict)).drop(
        "holders"
    )


def _rarity(profiles: int, contradicted: Column) -> Column:
    frequencies = F.map_values(
        F.map_filter("holders", lambda field, _: F.col("levels")[field] == SAME)
    )

    def sum_idf(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda acc, n: acc + F.log(profiles / n))

    # High-frequency values, such as a reseller's email, phone and address, tend to be correlated.
    # If the records otherwise conflict, count only the rarest of these values.
    rarest_shared = F.slice(
        F.sort_array(F.filter(frequencies, lambda n: n > PRIVATE_HOLDERS)), 1, 1
    )
    discounted = F.concat(
        F.filter(frequencies, lambda n: n <= PRIVATE_HOLDERS), rarest_shared
    )
    return sum_idf(F.when(contradicted, discounted).otherwise(frequencies))


def _is_fuzzy_matchable(text: Column) -> Column:
    # Exclude short values: any two state or country codes are within two edits of each other.
    return F.length(text) > 2 * NEAR_EDITS


def _comparison_level(field: str) -> Column:
    def is_fuzzy_match(name: str) -> Column:
        left = F.col(f"left.{name}")
        right = F.col(f"right.{name}")
        long_enough = _is_fuzzy_matchable(left) & _is_fuzzy_matchable(right)
        return long_enough & (F.levenshtein(left, right, NEAR_EDITS) >= 0)

    exact = F.col(f"left.{field}") == F.col(f"right.{field}")
    fuzzy = (
        is_fuzzy_match(field) | is_fuzzy_match("outer_names")
        if field == "person"
        else is_fuzzy_match(field)
    )
    return (
        F.when(exact.isNull(), MISSING)
        .when(exact, SAME)
        .when(fuzzy, NEAR)
        .otherwise(DIFFERENT)
    )


def _sum_weights_by_level(pairs: DataFrame, weight: Column) -> np.ndarray:
    """Return the total pair weight by field and comparison level."""
    exploded = pairs.select(
        weight.alias("weight"), F.posexplode("levels").alias("field", "level")
    )
    totals = np.zeros((len(FIELDS), len(LEVELS)))
    for field, level, total in (
        exploded.groupBy("field", "level").sum("weight").collect()
    ):
        totals[field, level] = total
    return totals


def _smoothed_level_probabilities(totals: np.ndarray) -> np.ndarray:
    """Return each field's non-missing level probabilities, additively smoothed to avoid zeros."""
    smoothed = totals[:, :MISSING] + 0.5
    return smoothed / smoothed.sum(axis=1, keepdims=True)
