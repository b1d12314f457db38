"""Tests that compare the graph jobs with in-memory reference implementations."""

import heapq
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    create_df,
    create_raw_trips_df,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
)
from tripledger.network.areas import build_area_closure
from tripledger.network.components import find_place_networks, place_networks
from tripledger.network.importance import compute_place_importance, pagerank
from tripledger.network.paths import compute_hub_distances, shortest_distances_from_hub


def reference_connected_components(routes: list[tuple]) -> list[tuple]:
    components = {place: {place} for route in routes for place in route if place}
    for start, end in filter(all, routes):
        merged = components[start] | components[end]
        components.update(dict.fromkeys(merged, merged))
    departure_counts = Counter(start for start, _ in routes)
    return sorted(
        (
            place,
            min(component),
            len(component),
            sum(departure_counts[member] for member in component),
        )
        for place, component in components.items()
    )


def reference_pagerank(routes: list[tuple], damping: float = 0.85) -> dict[str, float]:
    places = sorted({place for route in routes for place in route})
    transitions = np.zeros((len(places), len(places)))
    for start, end in routes:
        transitions[places.index(end), places.index(start)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(places)) - damping * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(places), (1 - damping) / len(places))
    )
    return dict(zip(places, scores, strict=True))


def reference_shortest_paths(trips: list[tuple]) -> list[tuple]:
    route_distances = defaultdict(lambda: defaultdict(list))
    for start, end, distance in trips:
        route_distances[start][end].append(distance)
    departure_counts = Counter(start for start, _, _ in trips)
    hub = min(departure_counts, key=lambda place: (-departure_counts[place], place))
    visited, queue = {}, [(0, 0, hub)]
    while queue:
        path_length, hops, place = heapq.heappop(queue)
        if place not in visited:
            visited[place] = (place, hub, path_length, hops)
            for end, distances in route_distances[place].items():
                heapq.heappush(
                    queue,
                    (path_length + statistics.median_low(distances), hops + 1, end),
                )
    return sorted(visited.values())


def create_trips_from_routes(spark, routes: list[tuple]):
    return create_raw_trips_df(
        spark, *(make_trip(local_inicio=start, local_fim=end) for start, end in routes)
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_match_reference_on_edge_case_data(spark, awkward_dir):
    routes = fetch_sql_rows(
        "SELECT local_inicio, local_fim FROM trips_raw", awkward_dir
    )
    assert collect_sorted_rows(
        place_networks(spark, awkward_dir)
    ) == reference_connected_components(routes)


def test_connected_components_handle_long_chains_and_isolated_nodes(spark):
    places = [f"Ponto {n}" for n in random.Random(1).sample(range(600), 600)]
    routes = [(places[n], places[n + 1])[:: (-1) ** n] for n in range(599) if n != 400]
    routes += [("Ilha", "Ilha"), ("Farol", None), ("", "Cais"), (None, None)]
    assert collect_sorted_rows(
        find_place_networks(create_trips_from_routes(spark, routes))
    ) == reference_connected_components(routes)


def test_area_closure_handles_deep_hierarchies_and_cycles(spark):
    parent_edges = [(n, n + 1) for n in range(40)] + [(40, 38)]
    closure_rows = collect_sorted_rows(
        build_area_closure(
            create_df(spark, "place_id BIGINT, parent_id BIGINT", parent_edges)
        )
    )
    ancestor_rows = [
        (place, area, area - place) for place in range(41) for area in range(place, 41)
    ]
    assert closure_rows == sorted(
        [*ancestor_rows, (39, 38, 2), (40, 38, 1), (40, 39, 2)]
    )


def test_place_importance_matches_exact_pagerank(spark, awkward_dir):
    routes = fetch_sql_rows(
        "SELECT local_inicio, local_fim FROM trips_raw", awkward_dir
    )
    # A directed cycle with a single incoming edge is the worst case for convergence.
    routes += [(f"Anel {n}", f"Anel {(n + 1) % 9}") for n in range(9)] + [
        ("Centro", "Anel 0")
    ]
    importance_rows = collect_sorted_rows(
        compute_place_importance(create_trips_from_routes(spark, routes))
    )
    routes = list(filter(all, routes))
    scores = {place: score for place, score, _ in importance_rows}
    assert scores == pytest.approx(reference_pagerank(routes), rel=1e-6)
    assert Counter({place: n for place, _, n in importance_rows}) == Counter(
        end for _, end in routes
    )


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_without_broadcasts(spark):
    routes = [("hub", f"spoke {n}") for n in range(40)] + [
        ("spoke 0", "hub"),
        ("hub", "hub"),
    ]
    edges_df = create_df(
        spark, "source STRING, target STRING, weight BIGINT", [(*r, 1) for r in routes]
    )
    scores = dict(collect_sorted_rows(pagerank(edges_df, damping=0.6)))
    assert scores == pytest.approx(reference_pagerank(routes, damping=0.6), rel=1e-6)


@pytest.mark.usefixtures("as_if_large")
def test_shortest_paths_match_reference_on_edge_case_data(spark, awkward_dir):
    trips_sql = (
        "SELECT local_inicio, local_fim, distance FROM ($cleaned_trips) WHERE routed"
    )
    expected = reference_shortest_paths(
        fetch_sql_rows(f"{trips_sql} AND distance > 0", awkward_dir)
    )
    assert (
        collect_sorted_rows(shortest_distances_from_hub(spark, awkward_dir)) == expected
    )


def test_shortest_paths_minimize_distance_then_hop_count(spark):
    trips = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("d", "e", 1), ("z", "a", 1)]
    trips += [("a", "c", 2), ("a", "e", 9), ("e", "f", 3), ("e", "f", 1), ("e", "a", 1)]
    rows = (
        make_trip(local_inicio=start, local_fim=end, distancia=str(km))
        for start, end, km in trips
    )
    actual = collect_sorted_rows(
        compute_hub_distances(create_raw_trips_df(spark, *rows))
    )
    assert actual == reference_shortest_paths(trips)
    assert actual[-1] == ("f", "a", 5, 4)
