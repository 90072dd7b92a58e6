"""Exact best-match search over token sets by Jaccard similarity, without an all-pairs comparison.

Short sets are joined on their large subsets, since the intersection of a similar pair must be such a subset.
Among candidates with the same subset and size, only the two smallest IDs can be the best match. This bounds
the number of candidates per query, regardless of token frequency.

Long sets have too many subsets and use prefix filtering instead (Bayardo, Ma and Srikant, 2007). They are
compared only if their sizes are close and they share two of their rarest tokens.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
)

from beatledger.operators.joins import (
    broadcast_or_salted_join,
    lookup_join,
    salted_join,
)
from beatledger.operators.ordering import min_row_per_group
from beatledger.scratch import materialize

# A set is short if it has at most this many subsets large enough to meet the similarity threshold.
MAX_SUBSETS = 300

# Each subset is encoded as a bitmask that must fit in one integer.
_MAX_SHORT_SIZE = 30


def best_matches(
    token_sets: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return the ``match_id`` and ``similarity`` of the best same-group candidate for each query ``id``.

    ``token_sets`` has the columns ``id``, ``group``, ``is_query`` and ``tokens``, a sorted array of distinct
    strings without spaces. An ID may have several sets and never matches itself. Sets with fewer than
    ``min_size`` tokens and pairs below the threshold are ignored. Ties are broken by the smallest ID.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    eligible = token_sets.withColumn("size", F.size("tokens")).filter(
        col("size") >= max(min_size, 1)
    )
    token_sets = materialize(eligible.distinct())
    masks = _subset_masks(threshold, min_size)
    overlaps = _short_set_overlaps(token_sets, masks).unionByName(
        _long_set_overlaps(token_sets, threshold, len(masks) - 1)
    )

    intersection_size = col("shared")
    union_size = col("size") + col("match_size") - col("shared")
    similar = overlaps.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    scored = similar.filter("id != match_id").withColumn(
        "negated", -intersection_size / union_size
    )
    best = min_row_per_group(scored, ["id"], ["negated", "match_id"])
    return best.select("id", "match_id", (-col("negated")).alias("similarity"))


def _subset_masks(threshold: Fraction, min_size: int) -> list[list[int]]:
    """Return, for each short set size, bitmasks of the subsets that can be a similar pair's intersection."""
    masks: list[list[int]] = [[]]
    for size in range(1, _MAX_SHORT_SIZE + 1):
        min_overlap = math.ceil(
            max(threshold * size, threshold / (1 + threshold) * (size + min_size))
        )
        if (
            sum(math.comb(size, overlap) for overlap in range(min_overlap, size + 1))
            > MAX_SUBSETS
        ):
            break
        subsets = (
            itertools.combinations(range(size), overlap)
            for overlap in range(min_overlap, size + 1)
        )
        masks.append(
            [
                sum(1 << index for index in subset)
                for subset in itertools.chain(*subsets)
            ]
        )
    return masks


def _prune_candidates(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the two smallest IDs per key; the second is a fallback in case the first is a self-match."""
    id_rank = dense_rank().over(Window.partitionBy(*keys).orderBy("id"))
    return (
        candidates.withColumn("place", id_rank)
        .filter("place <= 2")
        .drop("place")
        .distinct()
    )


def _short_set_overlaps(token_sets: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Return pairs of short sets, one row per common subset. The largest subset is the pair's true overlap."""
    masks_sql = ", ".join(
        f"array({', '.join(map(str, size_masks))})" for size_masks in masks
    )
    tokens_sql = ", ".join(
        f"if(mask & {1 << index} > 0, tokens[{index}], NULL)"
        for index in range(len(masks) - 1)
    )
    subsets = (
        token_sets.filter(col("size") < len(masks))
        .withColumn(
            "mask",
            expr(f"explode(get(cast(array({masks_sql}) AS array<array<int>>), size))"),
        )
        .withColumn("subset", expr(f"concat_ws(' ', {tokens_sql})"))
    )
    keys = ["group", "subset"]
    queries = subsets.filter("is_query").select(
        *keys, "id", "size", bit_count("mask").alias("shared")
    )
    index = _prune_candidates(
        subsets.filter("NOT is_query").select(*keys, "size", "id"), [*keys, "size"]
    )
    return lookup_join(
        queries, index.toDF(*keys, "match_size", "match_id"), keys, "inner"
    ).drop(*keys)


def _build_signatures(
    indexed_sets: DataFrame, threshold: Fraction, longest_short: int
) -> DataFrame:
    """Build signatures such that a similar query and candidate share at least one.

    Each signature hashes a size band and two rare tokens. A candidate is assigned to the band of its own size,
    and a query to the bands of all its possible matches. Tokens are hashed into ``colours`` buckets, with more
    buckets in higher bands. By the pigeonhole principle, two of a pair's first ``colours + 1`` common tokens
    share a bucket, so tokens are only paired within a bucket and the signature count is linear in the set size.
    """
    num = threshold.numerator
    denom = threshold.denominator
    tokens = indexed_sets.select(
        "set_no", "group", "is_query", "size", explode("tokens").alias("token")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("set_no").orderBy("count", "token")
    )
    min_match_size = f"if(size > {longest_short}, (size * {num}L + {denom - 1}) div {denom}, {longest_short + 1})"
    band_bounds = (
        f"length(bin(if(is_query, {size}, size))) - 1"
        for size in (min_match_size, f"size * {denom}L div {num}")
    )
    token_buckets = (
        lookup_join(tokens, tokens.groupBy("token").count(), ["token"], "inner")
        .withColumn("rarity", frequency_rank)
        .withColumn("band", expr(f"explode(sequence({', '.join(band_bounds)}))"))
        .withColumn(
            "colours", expr(f"greatest(1, shiftleft({num}L, band) div {4 * denom})")
        )
        .filter(f"(size - rarity + colours + 1) * {denom} >= size * {num}L")
        .groupBy(
            "set_no",
            "group",
            "is_query",
            "size",
            "band",
            expr("pmod(xxhash64(token), colours) AS colour"),
        )
        .agg(sort_array(collect_list("token")).alias("alike"))
    )
    # If a single common token can meet the threshold, also pair each token with itself.
    paired_token = expr(
        f"explode(slice(alike, place + if(size * {num}L <= {denom}, 1, 2), size))"
    )
    token_pairs = token_buckets.select(
        "*", posexplode("alike").alias("place", "token")
    ).withColumn("partner", paired_token)
    return token_pairs.selectExpr(
        "set_no",
        "group",
        "is_query",
        "size",
        "xxhash64(band, token, partner) AS signature",
    )


def _long_set_overlaps(
    token_sets: DataFrame, threshold: Fraction, longest_short: int
) -> DataFrame:
    """Compute overlaps for pairs that share a signature and include at least one long set."""
    num = threshold.numerator
    denom = threshold.denominator
    eligible = token_sets.filter(f"size * {denom} >= {(longest_short + 1) * num}")
    candidates = _prune_candidates(eligible.filter("NOT is_query"), ["group", "tokens"])
    eligible = eligible.filter("is_query").unionByName(candidates)
    indexed_sets = materialize(
        eligible.withColumn("set_no", monotonically_increasing_id())
    )

    signatures = materialize(_build_signatures(indexed_sets, threshold, longest_short))
    keys = ["group", "signature"]
    query_signatures = signatures.filter("is_query").select(*keys, "set_no", "size")
    candidate_signatures = signatures.filter("NOT is_query").selectExpr(
        *keys, "set_no AS match_no", "size AS match_size"
    )
    pairs = materialize(
        salted_join(query_signatures, candidate_signatures, keys, many_to_many=True)
        .filter(f"greatest(size, match_size) > {longest_short}")
        .filter(
            f"least(size, match_size) * {denom} >= greatest(size, match_size) * {num}"
        )
        .drop(*keys)
        .distinct()
    )
    set_lookup = indexed_sets.select("set_no", "id", "tokens")
    pairs = broadcast_or_salted_join(pairs, set_lookup, ["set_no"])
    pairs = broadcast_or_salted_join(
        pairs, set_lookup.toDF("match_no", "match_id", "match_tokens"), ["match_no"]
    )
    intersection_size = F.size(array_intersect("tokens", "match_tokens")).alias(
        "shared"
    )
    return pairs.select("id", "size", intersection_size, "match_size", "match_id")
