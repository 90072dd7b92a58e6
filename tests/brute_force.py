"""Pure-Python reference implementations for computing expected test results."""

from __future__ import annotations

import math
import re
from datetime import datetime


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    angles = [map(math.radians, position) for position in ((lat1, lon1), (lat2, lon2))]
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in angles
    ]
    return 2 * 6371 * math.asin(min(1.0, math.dist(*unit_vectors) / 2))


def is_finite(*numbers: float | None) -> bool:
    return all(number is not None and math.isfinite(number) for number in numbers)


def incident_rows(tables: dict[str, list[dict]]) -> list[dict]:
    return tables["incidents_2010s"] + tables["incidents_2020s"]


def incident_positions(tables: dict[str, list[dict]]) -> list[tuple[float, float]]:
    positions = [(row["lat"], row["lon"]) for row in incident_rows(tables)]
    return [
        position
        for position in positions
        if is_finite(*position) and position != (0, 0)
    ]


def station_positions(tables: dict[str, list[dict]]) -> list[tuple[float, float]]:
    return sorted(
        {
            (row["y"], row["x"])
            for row in tables["stations"]
            if is_finite(row["y"], row["x"])
        }
    )


def report_time(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AP]M", text, re.IGNORECASE | re.ASCII
    ):
        return None
    try:
        return datetime.strptime(text.upper(), "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        if src != dst and dst not in component_by_node.get(src, ()):
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
