"""Near-duplicate detection using SimHash and a meet-in-the-middle neighbour search.

Two fingerprints within Hamming distance ``d`` share a variant that is at most ``ceil(d / 2)`` bit flips from one
and ``floor(d / 2)`` from the other. Each distinct fingerprint therefore emits all variants within the outer
(larger) radius, and a shuffle co-locates equal variants. Every source fingerprint of a variant is then linked
to one *hub*, a source within the inner (smaller) radius. A hub is within distance ``d`` of all sources of its
variant, so these star graphs have the same connected components as an all-pairs comparison.

The shuffle key, called a *cell*, is the variant's low bits. All variants of one fingerprint in one cell are
shuffled as a single row and expanded by the receiving task: 37 rows instead of 2,081 for ``d = 3`` and 256 cells.
Skewed cells are split on additional bits, down to single variants if necessary.
"""

from __future__ import annotations

import math
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftright,
)

from beatledger.functions import ColumnOrName
from beatledger.llm.arrays import GOLDEN_RATIO, list_parent_indices, concat_ranges
from beatledger.llm.batches import Batches, map_groups, apply_text_udf
from beatledger.llm.documents import IDENTITY_COLUMNS, join_as_struct, identity_columns
from beatledger.llm.words import Words
from beatledger.llm.xxh64 import xxh64
from beatledger.operators.components import (
    EDGES_PER_CHUNK,
    connected_components,
    make_root_finder,
)
from beatledger.operators.joins import broadcast_or_salted_join, lookup_join
from beatledger.operators.ordering import min_row_per_group
from beatledger.scratch import materialize_parquet

SHINGLE_SEED = 42

# A cell is split when its row count plus its number of hub variants exceeds this threshold.
CELL_LOAD = 2_000_000

_FIRST_CELL_BITS = 8
_BITS_PER_SPLIT = 4
_VARIANTS_PER_BATCH = 1 << 17

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    normalized_bytes, word_offsets = words.spaced
    shingle_counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    text_indices = list_parent_indices(shingle_counts)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.offsets[1:][text_indices]
    )
    hashes = xxh64(
        normalized_bytes,
        word_offsets[shingle_starts],
        word_offsets[shingle_ends] - 1,
        SHINGLE_SEED,
    ).astype("<u8", copy=False)
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint: the bits set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces. A shorter
    text counts as one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    return apply_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), "bigint", text
    )


@cache
def _flip_masks(low_bit: int, high_bit: int, flips: int) -> np.ndarray:
    """Return all masks with at most ``flips`` bits set in the range ``[low_bit, high_bit)``."""
    bits = [1 << bit for bit in range(low_bit, high_bit)]
    return np.array(
        [
            sum(subset)
            for count in range(flips + 1)
            for subset in combinations(bits, count)
        ],
        np.uint64,
    )


def _hamming_ball_size(num_bits: int, flips: int) -> int:
    return sum(math.comb(num_bits, count) for count in range(flips + 1))


def _split_cells(cells: DataFrame, depth: int, max_flips: int) -> DataFrame:
    """Extend each cell key with the next fingerprint bits, emitting one row per combination of remaining flips."""
    masks = (
        _flip_masks(0, _BITS_PER_SPLIT, max_flips - used_flips).tolist()
        for used_flips in range(max_flips + 1)
    )
    exploded_df = cells.withColumn(
        "mask", explode(array(*map(lit, masks))[col("flips")])
    )
    next_bits = (
        shiftright("fingerprint", depth)
        .bitwiseAND((1 << _BITS_PER_SPLIT) - 1)
        .bitwiseXOR(col("mask"))
    )
    return exploded_df.select(
        shiftleft(next_bits, depth).bitwiseOR(col("cell")).alias("cell"),
        "fingerprint",
        (col("flips") + bit_count("mask")).alias("flips"),
    )


def _link_matching_variants(
    cells: pa.RecordBatch, depth: int, max_distance: int
) -> Batches:
    """Expand the variants in a batch of complete cells and link each variant's sources to its hub."""
    cell_keys, fingerprints = (
        cells[name].to_numpy().view(np.uint64) for name in ("cell", "fingerprint")
    )
    flips = cells["flips"].to_numpy()
    base_variants = fingerprints & np.uint64(2**64 - 2**depth) | cell_keys

    def iter_variants(radius: int):
        for used_flips in range(radius + 1):
            masks = _flip_masks(depth, 64, radius - used_flips)
            source_rows = np.flatnonzero(flips == used_flips)
            for chunk in np.array_split(
                source_rows, 1 + len(source_rows) * len(masks) // _VARIANTS_PER_BATCH
            ):
                yield chunk, len(masks), (base_variants[chunk, None] ^ masks).ravel()

    inner_chunks = list(iter_variants(max_distance // 2))
    hub_variants, first_indices = np.unique(
        np.concatenate([variants for *_, variants in inner_chunks]), return_index=True
    )
    hub_rows = np.concatenate(
        [
            np.repeat(source_rows, variants_per_row)
            for source_rows, variants_per_row, _ in inner_chunks
        ]
    )[first_indices]
    # Most variants have no match, and a sparse bitmap rejects them faster than a binary search.
    slot_bits = len(hub_variants).bit_length() + 4
    bitmap = np.zeros(1 << slot_bits, bool)
    bitmap[hub_variants * GOLDEN_RATIO >> 64 - slot_bits] = True

    for source_rows, variants_per_row, variants in iter_variants(
        (max_distance + 1) // 2
    ):
        candidates = np.flatnonzero(
            bitmap[(variants * GOLDEN_RATIO >> 64 - slot_bits).view(np.int64)]
        )
        hub_indices = np.minimum(
            np.searchsorted(hub_variants, variants[candidates]), len(hub_variants) - 1
        )
        candidate_sources, candidate_hubs = (
            source_rows[candidates // variants_per_row],
            hub_rows[hub_indices],
        )
        is_match = (hub_variants[hub_indices] == variants[candidates]) & (
            candidate_sources != candidate_hubs
        )
        src, dst = (
            fingerprints[rows]
            for rows in divmod(
                np.unique(
                    (candidate_sources * len(cell_keys) + candidate_hubs)[is_match]
                ),
                len(cell_keys),
            )
        )
        within_distance = np.bitwise_count(src ^ dst) <= max_distance
        if within_distance.any():
            yield pa.record_batch(
                [
                    src[within_distance].view(np.int64),
                    dst[within_distance].view(np.int64),
                ],
                names=["one", "other"],
            )


def _spanning_links(cells: pa.RecordBatch, depth: int, max_distance: int) -> Batches:
    """Return at most one edge per row, pointing to the smallest fingerprint connected to it within these cells."""
    return make_root_finder(EDGES_PER_CHUNK)(
        _link_matching_variants(cells, depth, max_distance)
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    num_fingerprints = fingerprints.count()
    cells = fingerprints.select(
        lit(0).cast("bigint").alias("cell"), "fingerprint", lit(0).alias("flips")
    )
    edge_dfs = []
    for depth in range(_BITS_PER_SPLIT, 65, _BITS_PER_SPLIT):
        cells = _split_cells(cells, depth - _BITS_PER_SPLIT, outer_radius)
        mean_load = (
            num_fingerprints
            * (
                _hamming_ball_size(64, inner_radius)
                + _hamming_ball_size(depth, outer_radius)
            )
            / 2**depth
        )
        if depth < _FIRST_CELL_BITS or 2 * mean_load > CELL_LOAD:
            continue
        row_load = lit(
            [
                1 + _hamming_ball_size(64 - depth, inner_radius - used_flips)
                for used_flips in range(outer_radius + 1)
            ]
        )[col("flips")]
        cell_loads = cells.groupBy("cell").agg(F.sum(row_load).alias("load"))
        skewed_cells = materialize_parquet(
            cell_loads.filter(col("load") > CELL_LOAD).select("cell")
        )
        is_final_depth = depth == 64 or skewed_cells.isEmpty()
        leaf_cells = (
            cells
            if is_final_depth
            else broadcast_or_salted_join(cells, skewed_cells, ["cell"], "left_anti")
        )
        find_edges = partial(_spanning_links, depth=depth, max_distance=max_distance)
        edge_dfs.append(
            map_groups(leaf_cells, "cell", find_edges, "one bigint, other bigint")
        )
        if is_final_depth:
            break
        cells = materialize_parquet(
            broadcast_or_salted_join(cells, skewed_cells, ["cell"], "left_semi")
        )
    return reduce(DataFrame.union, edge_dfs)


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, identity columns, fingerprint and ``group`` (the smallest fingerprint in its component)."""
    if max_distance < 0:
        raise ValueError("The bit distance cannot be negative.")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted_df = materialize_parquet(
        documents.withColumns(identity_columns()).select(
            "doc_id", *IDENTITY_COLUMNS, fingerprint
        )
    )
    edges_df = fingerprint_links(
        materialize_parquet(fingerprinted_df.select("fingerprint").distinct()),
        max_distance,
    )
    fingerprinted_df = broadcast_or_salted_join(
        fingerprinted_df,
        connected_components(edges_df).toDF("fingerprint", "group"),
        ["fingerprint"],
        "left",
    )
    return fingerprinted_df.withColumn("group", coalesce("group", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping all other columns.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked like any
    other; long texts are not truncated. Rows with a null or duplicate id are matched on their own text, and a
    component with only null ids has a null ``component_id``. Empty input produces empty output.
    """
    grouped_df = materialize_parquet(
        _assign_duplicate_groups(documents, shingle_words, max_distance).drop(
            *IDENTITY_COLUMNS
        )
    )
    labels_df = grouped_df.groupBy("group").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("members")
    )
    labelled_df = lookup_join(
        grouped_df, labels_df.filter("members > 1").drop("members"), ["group"]
    )
    return labelled_df.select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`near_duplicate_groups`.

    Null ids sort last, ties are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    canonical_df = min_row_per_group(
        _assign_duplicate_groups(documents, shingle_words, max_distance),
        ["group"],
        IDENTITY_COLUMNS,
    )
    matched_df, struct_name = join_as_struct(
        documents,
        materialize_parquet(canonical_df.drop("group")),
        identity_columns(),
        "inner",
    )
    row_number = F.row_number().over(
        Window.partitionBy(
            *(col(struct_name)[name] for name in IDENTITY_COLUMNS)
        ).orderBy("doc_id")
    )
    return (
        matched_df.withColumn(struct_name, row_number)
        .filter(col(struct_name) == 1)
        .drop(struct_name)
    )
