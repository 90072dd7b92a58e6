"""Topic modelling of MO codes with probabilistic latent semantic analysis (PLSA; Hofmann, 1999).

A theme (topic) is a distribution over hashed codes. Each expectation-maximisation (EM) iteration reads every
distinct code set, weighted by its report count, so the fit covers all reports and codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    split,
    transform,
    when,
)

from beatledger.functions import evaluate_once
from beatledger.functions.codes import token_set
from beatledger.models.training import TERM_SLOTS
from beatledger.operators.codebook import codebook_entries
from beatledger.operators.joins import ensure_min_partitions
from beatledger.operators.ordering import top_per_group
from beatledger.scratch import materialize, materialize_parquet
from beatledger.sources.folders import output_path
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_incidents, read_table

_CODES_PER_THEME = 10
_INFERENCE_STEPS = 8

# Additive smoothing of the expected counts, so that no code has zero probability in any theme.
_SMOOTHING = 0.01

# Approximate number of codes per chunk, sized so that all inference iterations stay in the CPU cache.
_CODES_AT_ONCE = 8_192

_Batches = Iterator[pa.RecordBatch]


def mo_themes(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    themes: int = 12,
    passes: int = 12,
    term_slots: int = TERM_SLOTS,
    seed: int = 7,
) -> DataFrame:
    """Fit a topic model on MO codes and return the theme mixture of each incident row and each area.

    Rows at both the ``incident`` and ``area`` grain have ``theme_mix``, proportions that sum to 1, and
    ``main_theme``, the 1-based index of the largest. An area's mixture is the mean over its ``coded_rows``.
    Both columns are null only where there are no codes. Also writes the model, the mixtures and
    ``theme_codes``, each theme's top codes with their descriptions.
    """
    base_path = output_path(spark, output_dir, "mo_themes")

    def to_slot(code: Column) -> Column:
        return pmod(F.hash(code), lit(term_slots))

    reports = ensure_min_partitions(
        read_incidents(spark, data).select("dr_no", "area_name", "mocodes")
    )
    reports = reports.withColumn("terms", evaluate_once(token_set())).withColumn(
        "slots", transform("terms", to_slot)
    )
    code_sets = (
        reports.filter(F.size("terms") > 0)
        .groupBy(array_join("terms", " ").alias("terms"))
        .count()
    )
    code_sets = code_sets.withColumn("terms", split("terms", " "))
    code_sets = materialize_parquet(
        code_sets.withColumn("slots", transform("terms", to_slot))
    )
    codes = (
        code_sets.select(explode("terms").alias("mo_code"), "count")
        .groupBy("mo_code")
        .agg(F.sum("count").alias("uses"))
    )
    codes = materialize_parquet(codes.withColumn("slot", to_slot(col("mo_code"))))
    used_slots, weights = _fit(
        _pack_code_sets(code_sets), codes, (term_slots, themes), passes, seed
    )
    model = pa.table(
        {
            "slot": used_slots,
            "weights": pa.array(list(weights[used_slots]), pa.list_(pa.float64())),
        }
    )
    model = write_table(spark.createDataFrame(model), f"{base_path}/model")
    write_table(
        _describe_themes(model, codes, read_table(spark, data, "mo_codes")),
        f"{base_path}/theme_codes",
    )

    estimate_mixtures = _make_mixture_estimator(spark.sparkContext.broadcast(weights))

    def predict_mixtures(slots):
        mixtures = estimate_mixtures(slots)
        return pa.ListArray.from_arrays(
            np.arange(0, mixtures.size + 1, themes, dtype=np.int32), mixtures.ravel()
        )

    mixture = when(
        F.size("slots") > 0, arrow_udf(predict_mixtures, "array<double>")("slots")
    ).alias("theme_mix")
    incidents = write_table(
        reports.select("dr_no", "area_name", "mocodes", mixture),
        f"{base_path}/incident_mixes",
    )
    mean_mixture = F.array(*(avg(col("theme_mix")[index]) for index in range(themes)))
    areas = incidents.groupBy("area_name").agg(
        count("theme_mix").alias("coded_rows"),
        when(count("theme_mix") > 0, mean_mixture).alias("theme_mix"),
    )
    areas = write_table(areas, f"{base_path}/area_mixes").withColumn(
        "grain", lit("area")
    )
    return (
        incidents.selectExpr(
            "'incident' AS grain", "*", "bigint(theme_mix IS NOT NULL) AS coded_rows"
        )
        .unionByName(areas, allowMissingColumns=True)
        .withColumn(
            "main_theme", expr("int(array_position(theme_mix, array_max(theme_mix)))")
        )
    )


def _make_mixture_estimator(weights: Broadcast) -> Callable[..., np.ndarray]:
    """Return a function that estimates the theme mixture of each list of hash slots.

    Given each list's report count in ``counts``, it also adds the expected counts per theme and slot to ``totals``.
    """

    def estimate(
        lists: pa.ListArray,
        counts: np.ndarray | None = None,
        totals: np.ndarray | None = None,
    ) -> np.ndarray:
        sizes = lists.value_lengths().to_numpy()
        flat_slots = lists.flatten().to_numpy().astype(np.intp)
        offsets = np.cumsum(sizes) - sizes
        n_themes = weights.value.shape[1]
        mixtures = np.ones((len(lists), n_themes))
        # Stack equal-length lists into a (codes, themes, lists) array, so each iteration is two einsum calls.
        for size in np.unique(sizes[sizes > 0]):
            indexes, chunk_size = np.flatnonzero(sizes == size), max(
                1, _CODES_AT_ONCE // size
            )
            for rows in (
                indexes[start : start + chunk_size]
                for start in range(0, len(indexes), chunk_size)
            ):
                slots = flat_slots[offsets[rows] + np.arange(size)[:, None]]
                likelihoods = np.ascontiguousarray(
                    weights.value.take(slots, axis=0).transpose(0, 2, 1)
                )
                mixture = np.ones((n_themes, len(rows)))
                for _ in range(_INFERENCE_STEPS):
                    prev_mixture = mixture
                    scales = 1 / np.einsum("ctl,tl->cl", likelihoods, mixture)
                    mixture = prev_mixture * np.einsum(
                        "ctl,cl->tl", likelihoods, scales
                    )
                mixtures[rows] = mixture.T / size
                if totals is not None:
                    expected = np.einsum(
                        "ctl,cl->tcl",
                        likelihoods * prev_mixture,
                        scales * counts[rows],
                        order="C",
                    )
                    for theme_totals, theme_expected in zip(totals, expected):
                        np.add.at(theme_totals, slots.ravel(), theme_expected.ravel())
        return mixtures

    return estimate


def _pack_code_sets(code_sets: DataFrame) -> DataFrame:
    """Pack each Arrow batch of ``slots`` and ``count`` into one row, to avoid per-set conversion in every iteration."""

    def pack_batches(batches: _Batches) -> _Batches:
        for batch in batches:
            arrays = {
                "offsets": batch["slots"].offsets,
                "slots": batch["slots"].values,
                "count": batch["count"],
            }
            yield pa.record_batch(
                {name: [array.to_numpy().tobytes()] for name, array in arrays.items()}
            )

    return materialize(
        code_sets.select("slots", "count").mapInArrow(
            pack_batches, "offsets binary, slots binary, count binary"
        )
    )


def _fit(
    packed_sets: DataFrame,
    codes: DataFrame,
    shape: tuple[int, int],
    passes: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the used hash slots and the slot-by-theme weight matrix."""
    used_slots = np.sort(codes.select("slot").distinct().toArrow()["slot"].to_numpy())
    weights = np.zeros(shape)
    weights[used_slots] = np.random.default_rng(seed).gamma(
        100, 1 / 100, (len(used_slots), shape[1])
    )
    for _ in range(passes if len(used_slots) else 0):
        broadcast_weights = packed_sets.sparkSession.sparkContext.broadcast(
            weights / weights.sum(axis=0)
        )
        weights[used_slots] = (
            _expected_counts(packed_sets, broadcast_weights, shape[1]) + _SMOOTHING
        )
        broadcast_weights.destroy()
    weights[used_slots] /= weights.sum(axis=0)
    return used_slots, weights


def _expected_counts(
    packed_sets: DataFrame, weights: Broadcast, themes: int
) -> np.ndarray:
    """Run the E-step and return the expected counts per used slot and theme, sorted by slot."""
    estimate = _make_mixture_estimator(weights)
    theme_cols = [f"theme_{index}" for index in range(themes)]

    def accumulate(batches: _Batches) -> _Batches:
        totals = np.zeros(weights.value.shape[::-1])
        for row in (row for batch in batches for row in batch.to_struct_array()):
            offsets, slots = (
                np.frombuffer(row[name].as_py(), np.int32)
                for name in ("offsets", "slots")
            )
            estimate(
                pa.ListArray.from_arrays(offsets, slots),
                np.frombuffer(row["count"].as_py(), np.int64),
                totals,
            )
        seen_slots = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen_slots, *totals[:, seen_slots]], names=["slot", *theme_cols]
        )

    counts = packed_sets.mapInArrow(
        accumulate, "slot bigint, " + ", ".join(f"{name} double" for name in theme_cols)
    )
    slot_totals = counts.groupBy("slot").sum(*theme_cols).toArrow().sort_by("slot")
    return np.column_stack([column.to_numpy() for column in slot_totals.columns[1:]])


def _describe_themes(
    model: DataFrame, codes: DataFrame, codebook: DataFrame
) -> DataFrame:
    share_of_slot = col("uses") / F.sum("uses").over(Window.partitionBy("slot"))
    weighted = (
        codes.withColumn("share", share_of_slot)
        .join(model, "slot")
        .select("*", posexplode("weights"))
    )
    weighted = weighted.selectExpr(
        "pos + 1 AS theme", "mo_code", "col * share AS weight"
    )
    top_codes = top_per_group(
        weighted, ["theme"], [desc("weight"), "mo_code"], _CODES_PER_THEME
    )
    descriptions = (
        codebook_entries(codebook)
        .groupBy("mo_code")
        .agg(F.min("description").alias("description"))
    )
    return top_codes.join(descriptions, "mo_code", "left").select(
        "theme", "mo_code", "description", "weight"
    )
