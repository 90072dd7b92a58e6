"""Near-minimum-cost allocation of weighted rows to equal-capacity destinations (a transportation problem).

Rows are aggregated into *lots*, which are allocated optimally using their mean costs. This yields a dual price for
each full destination. Every lot is then split by its rows' cheapest destination at those prices, and the problem is
solved again for the refined lots. The prices also give a lower bound on the cost, which is used as the stopping
criterion. Once no lot splits, the result is optimal.

Only per-lot totals are collected to the driver. Their number depends on the destinations and iterations, not on the
row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, lit, pmod, xxhash64, zip_with

from beatledger.operators.joins import broadcast_or_salted_join, lookup_join
from beatledger.scratch import materialize
from beatledger.session import get_parallelism
from beatledger.sources.tables import create_local_df


def allocate_rows(
    df: DataFrame,
    keys: Sequence[str],
    num_destinations: int,
    capacity: int,
    tolerance: float,
) -> DataFrame:
    """Allocate each row's units to destinations, at a total cost of at most ``1 + tolerance`` times the optimum.

    ``df`` must be non-empty and have unique ``keys``, a positive ``count`` and ``costs``, an array of unit costs by
    destination. Returns ``keys``, ``destination`` (zero-based), ``amount`` and unit ``cost`` for each destination
    that receives part of a row.
    """
    df = df.withColumn("lot", lit(0))
    prices = np.zeros(num_destinations)
    lower_bound = 0.0
    previous_lot_count = 0
    weighted_costs = expr(
        f"array({', '.join(f'sum(count * costs[{index}])' for index in range(num_destinations))})"
    )
    while True:
        df = materialize(_split_lots(df, prices))
        totals = (
            df.groupBy("lot")
            .agg(F.sum("count"), expr("sum(count * least)"), weighted_costs)
            .collect()
        )
        lots, counts, min_adjusted_costs, costs = map(np.array, zip(*sorted(totals)))
        costs = costs / counts[:, None]
        lower_bound = max(
            lower_bound, min_adjusted_costs.sum() - capacity * prices.sum()
        )
        cost_limit = (
            np.inf if len(lots) == previous_lot_count else (1 + tolerance) * lower_bound
        )
        flow, prices = solve_min_cost_flow(costs, counts, capacity)
        if (flow * costs).sum() <= cost_limit:
            allocations = materialize(_distribute_flow(df, keys, lots, flow))
            if allocations.agg(expr("sum(amount * cost)")).first()[0] <= cost_limit:
                return allocations
        previous_lot_count = len(lots)


def _split_lots(df: DataFrame, prices: np.ndarray) -> DataFrame:
    """Split ``lot`` by each row's cheapest destination at these prices, and add that cost plus price as ``least``."""
    adjusted_costs = zip_with(
        "costs", lit(prices.tolist()), lambda cost, price: cost + price
    )
    df = df.withColumn("priced", adjusted_costs).withColumn(
        "least", array_min("priced")
    )
    return df.withColumn(
        "lot", expr("xxhash64(lot, array_position(priced, least))")
    ).drop("priced")


def _distribute_flow(
    df: DataFrame, keys: Sequence[str], lots: np.ndarray, flow: np.ndarray
) -> DataFrame:
    """Convert per-lot flows to per-row allocations by intersecting their cumulative unit ranges.

    Running totals are computed in hash slices so that no single task processes a whole lot.
    """
    end_offsets = flow.cumsum(axis=1)
    lot, destination = flow.nonzero()
    ranges = np.column_stack(
        [
            lots[lot],
            destination,
            (end_offsets - flow)[lot, destination],
            end_offsets[lot, destination],
        ]
    )
    quotas = create_local_df(
        df.sparkSession,
        ranges.tolist(),
        "lot bigint, destination int, low bigint, high bigint",
    )

    df = df.withColumn("slice", pmod(xxhash64(*keys), get_parallelism(df.sparkSession)))
    slice_sizes = df.groupBy("lot", "slice").agg(F.sum("count").alias("size"))
    slice_offset = F.sum("size").over(Window.partitionBy("lot").orderBy("slice")) - col(
        "size"
    )
    df = lookup_join(
        df,
        slice_sizes.select("lot", "slice", slice_offset.alias("base")),
        ["lot", "slice"],
        "inner",
    )
    running_total = col("base") + F.sum("count").over(
        Window.partitionBy("lot", "slice").orderBy(*keys)
    )
    allocations = broadcast_or_salted_join(
        df.withColumn("through", running_total), quotas, ["lot"]
    )
    amount = "least(through, high) - greatest(through - count, low) AS amount"
    return allocations.selectExpr(
        *keys, "destination", amount, "costs[destination] AS cost"
    ).filter("amount > 0")


def solve_min_cost_flow(
    costs: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost flow from each lot to each destination, and the destinations' dual prices.

    Every lot starts at its cheapest destination, and the excess is moved along successive shortest paths.
    """
    num_destinations = costs.shape[1]
    if counts.sum() > capacity * num_destinations:
        raise ValueError("The destinations cannot hold all units.")
    flow = np.zeros(costs.shape, np.int64)
    flow[np.arange(len(counts)), costs.argmin(axis=1)] = counts
    loads = flow.sum(axis=0)
    prices = np.zeros(num_destinations)
    # The minimum cost of moving a unit between each pair of destinations, and the lot that achieves it.
    edge_costs = np.full((num_destinations, num_destinations), np.inf)
    edge_lots = np.zeros((num_destinations, num_destinations), int)
    changed_nodes = loads.nonzero()[0]
    while (loads > capacity).any():
        for origin in changed_nodes:
            assigned_lots = flow[:, origin].nonzero()[0]
            cost_deltas = costs[assigned_lots] - costs[assigned_lots, origin, None]
            edge_costs[origin], edge_lots[origin] = (
                cost_deltas.min(axis=0),
                assigned_lots[cost_deltas.argmin(axis=0)],
            )
        reduced_costs = np.maximum(edge_costs + prices - prices[:, None], 0)
        changed_nodes, distances = _shortest_path(
            reduced_costs, loads > capacity, loads < capacity
        )
        origins = changed_nodes[:-1]
        targets = changed_nodes[1:]
        moved_lots = edge_lots[origins, targets]
        amount = min(
            loads[origins[0]] - capacity,
            capacity - loads[targets[-1]],
            flow[moved_lots, origins].min(),
        )
        flow[moved_lots, origins] -= amount
        flow[moved_lots, targets] += amount
        loads[origins[0]] -= amount
        loads[targets[-1]] += amount
        prices += np.maximum(distances[targets[-1]] - distances, 0)
    return flow, prices


def _shortest_path(
    edge_costs: np.ndarray, is_source: np.ndarray, is_sink: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the shortest path from any source to any sink, and every node's distance from the sources."""
    distances = np.where(is_source, 0, np.inf)
    predecessors = np.full(len(edge_costs), -1)
    while True:
        path_costs = distances[:, None] + edge_costs
        is_shorter = path_costs.min(axis=0) < distances
        if not is_shorter.any():
            break
        distances[is_shorter], predecessors[is_shorter] = (
            path_costs.min(axis=0)[is_shorter],
            path_costs.argmin(axis=0)[is_shorter],
        )
    path = [np.where(is_sink, distances, np.inf).argmin()]
    while predecessors[path[-1]] >= 0:
        path.append(predecessors[path[-1]])
    return path[::-1], distances
