"""Test that long token sets match at the threshold and that one shared token does not produce a candidate pair."""

from __future__ import annotations

from fractions import Fraction

from beatledger.operators import similarity
from beatledger.sources.tables import create_local_df
from tests.comparing import assert_same_rows

THRESHOLD = Fraction(7, 10)


def test_sets_at_exact_threshold_match_across_size_bands(spark):
    token_sets, expected = [], []
    for size in (20, 40, 70, 130, 600):
        tokens = sorted(f"{size}_{index}" for index in range(size))
        subset = tokens[: size * 7 // 10]
        for group, (query, candidate) in enumerate(
            [(tokens, subset), (subset, tokens), (tokens, subset[1:])], size
        ):
            token_sets += [
                (group, group, True, query),
                (-group, group, False, candidate),
            ]
        expected += [(size, -size, 0.7), (size + 1, -size - 1, 0.7)]
    sets_df = create_local_df(
        spark,
        token_sets,
        "id bigint, group int, is_query boolean, tokens array<string>",
    )
    assert_same_rows(similarity.best_matches(sets_df, THRESHOLD), expected)


def test_sets_with_one_shared_token_are_not_paired(spark):
    # Each set is a line in the affine plane modulo 17, so any two sets share at most one token.
    tokens_expr = "array_sort(transform(sequence(0, 16), x -> concat(x, '_', (id div 17 * x + id) % 17))) AS tokens"
    sets_df = spark.range(17 * 17).selectExpr(
        "id", "1 AS group", "id % 2 = 0 AS is_query", tokens_expr, "17 AS size"
    )
    assert (
        similarity._long_set_overlaps(sets_df, THRESHOLD, longest_short=10).count() == 0
    )
