"""Slow but simple pure-Python reference implementations for testing the complex operators."""

import math
import statistics


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def components(edges):
    """Return the connected components with more than one node."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    distinct = {id(members): members for members in component_by_node.values()}
    return {frozenset(members) for members in distinct.values() if len(members) > 1}


def sigma_clip(values):
    """Clip at 3 sigma; return (inlier count, outlier count, iterations, mean, min, max)."""
    retained, iterations = values, 0
    while len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(retained),
        len(values) - len(retained),
        iterations,
        statistics.mean(retained),
        min(retained),
        max(retained),
    )


def haversine_metres(point1, point2):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    lat_term = math.sin((lat1 - lat2) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(lat_term + lon_term))))


def find_nearest_neighbours(points, k, radius_m):
    """Return (id, rank, neighbour, distance) rows for a dict of id to (latitude, longitude)."""
    neighbours = []
    for query_id, query_point in points.items():
        distances = sorted(
            (haversine_metres(query_point, point), i)
            for i, point in points.items()
            if i != query_id
        )
        ranked = enumerate(distances[:k], 1)
        neighbours += [
            (query_id, rank, i, metres)
            for rank, (metres, i) in ranked
            if metres <= radius_m
        ]
    return neighbours
