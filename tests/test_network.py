"""Test the network jobs against in-memory reference graph algorithms."""

import itertools
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from linernotes.graph.blocks import EdgeBlocks
from linernotes.graph.core import Graph
from linernotes.graph.credits import build_collaboration_graph
from linernotes.models.collaborators import embed_artists
from linernotes.plans import network
from linernotes.sources.scratch import get_scratch_folder
from tests.helpers import (
    connect_duckdb,
    make_listings_df,
    settings,
    measure_shuffle_bytes,
    collect_tuples,
    write_catalogue,
)


def parse_artists(credit: str | None) -> list[str]:
    return sorted(set((credit or "").split(";")) - {""})


def build_adjacency(data_dir) -> dict[str, Counter]:
    adjacency = {}
    for (credit,) in (
        connect_duckdb(data_dir).sql("SELECT artists FROM tracks").fetchall()
    ):
        for artist in parse_artists(credit):
            adjacency.setdefault(artist, Counter()).update(
                set(parse_artists(credit)) - {artist}
            )
    return adjacency


def search(adjacency, source) -> dict[str, tuple]:
    bfs_tree, frontier = {source: (0, None)}, [source]
    for distance in itertools.count(1):
        next_frontier = {}
        for artist in sorted(frontier):
            for neighbour in adjacency[artist].keys() - bfs_tree.keys():
                next_frontier.setdefault(neighbour, (distance, artist))
        if not next_frontier:
            return bfs_tree
        bfs_tree |= next_frontier
        frontier = next_frontier


def find_connected_components(adjacency) -> dict[str, tuple]:
    components = {}
    for artist in sorted(adjacency):
        if artist not in components:
            members = search(adjacency, artist)
            components |= dict.fromkeys(members, (artist, len(members)))
    return components


def compute_modularity(adjacency, labels) -> float:
    total_weight = sum(neighbours.total() for neighbours in adjacency.values())
    internal_weight, strengths = 0, Counter()
    for artist, label in labels.items():
        strengths[label] += adjacency[artist].total()
        internal_weight += sum(
            w for other, w in adjacency[artist].items() if labels[other] == label
        )
    return internal_weight / total_weight - sum(
        (s / total_weight) ** 2 for s in strengths.values()
    )


@pytest.fixture(scope="module")
def shapes(tmp_path_factory) -> str:
    """Write a graph with a star joined to a long path, a clique, a high-weight edge and isolates."""
    chain = [f"link {n}" for n in random.Random(0).sample(range(100), 20)]
    credits = [f"hub;guest {n}" for n in range(60)] + ["hub;" + chain[0]]
    credits += [";".join(pair) for pair in itertools.pairwise(chain)]
    credits += [";".join(f"choir {n}" for n in range(30))] + ["🎸;ｚ"] * 200
    credits += ["alone", "twice;twice", "dangling;", "", ";", None]
    tracks = [{"artists": credit} for credit in credits]
    return write_catalogue(tmp_path_factory.mktemp("shapes"), tracks=tracks)


@pytest.fixture(params=["sample", "awkward", "shapes", "shapes with a salted hub"])
def catalogue(request) -> str:
    if "salted" in request.param:
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param.split()[0])


def test_connected_components(spark, catalogue):
    expected = [
        (artist, *component)
        for artist, component in find_connected_components(
            build_adjacency(catalogue)
        ).items()
    ]
    assert collect_tuples(network.artist_components(spark, catalogue)) == sorted(
        expected
    )


def test_long_chain_is_one_component(spark, tmp_path):
    chain = [{"artists": f"{n:05};{n + 1:05}"} for n in range(3000)]
    components_df = network.artist_components(
        spark, write_catalogue(tmp_path, tracks=chain)
    )
    assert collect_tuples(components_df.drop("artist").distinct()) == [("00000", 3001)]


def test_distance_from_hub(spark, catalogue):
    adjacency = build_adjacency(catalogue)
    hub = min(adjacency, key=lambda artist: (-len(adjacency[artist]), artist))
    bfs_tree = search(adjacency, hub)
    expected = [
        (artist, hub, *bfs_tree.get(artist, (None, None)))
        for artist in sorted(adjacency)
    ]
    assert (
        collect_tuples(network.artist_distance_from_hub(spark, catalogue)) == expected
    )


def test_hub_is_first_artist_by_name_when_graph_has_no_edges(spark, tmp_path):
    data_dir = write_catalogue(tmp_path, tracks=[{"artists": "B"}, {"artists": "A;A"}])
    expected = [("A", "A", 0, None), ("B", "A", None, None)]
    assert collect_tuples(network.artist_distance_from_hub(spark, data_dir)) == expected


def test_influence_matches_pagerank_within_one_percent(spark, catalogue):
    adjacency = {
        artist: neighbours
        for artist, neighbours in build_adjacency(catalogue).items()
        if neighbours
    }
    node_ids = {artist: n for n, artist in enumerate(sorted(adjacency))}
    edges = [
        (node_ids[a], node_ids[b], w)
        for a in adjacency
        for b, w in adjacency[a].items()
    ]
    source, target, weight = np.array(edges).T
    transition_probs = weight / np.bincount(source, weight)[source]
    scores = np.ones(len(adjacency))
    for _ in range(300):
        scores = 0.15 + 0.85 * np.bincount(target, scores[source] * transition_probs)

    actual = collect_tuples(network.artist_influence(spark, catalogue))
    assert [row[:3] for row in actual] == [
        (a, len(adjacency[a]), adjacency[a].total()) for a in node_ids
    ]
    assert [row[3] for row in actual] == pytest.approx(scores, rel=0.01)


def test_communities_are_connected_and_meet_modularity_threshold(spark, catalogue):
    adjacency = {
        artist: neighbours
        for artist, neighbours in build_adjacency(catalogue).items()
        if neighbours
    }
    actual = collect_tuples(network.artist_communities(spark, catalogue))
    assert [row[:2] for row in actual] == [
        (a, adjacency[a].total()) for a in sorted(adjacency)
    ]

    members = defaultdict(set)
    for artist, _, label, size in actual:
        members[label, size].add(artist)
    for (label, size), artists in members.items():
        subgraph = {
            a: dict.fromkeys(artists.intersection(adjacency[a])) for a in artists
        }
        assert (label, size) == (min(artists), len(artists))
        assert search(subgraph, label).keys() == artists
    threshold = 0.85 if len(adjacency) >= 500 else 0
    assert (
        compute_modularity(adjacency, {artist: label for artist, _, label, _ in actual})
        >= threshold
    )


def test_suggests_five_new_collaborators_per_artist(spark, catalogue):
    adjacency = build_adjacency(catalogue)
    suggestions = defaultdict(list)
    for artist, rank, candidate, distance in collect_tuples(
        network.suggest_collaborators(spark, catalogue)
    ):
        assert (
            candidate in adjacency
            and candidate != artist
            and candidate not in adjacency[artist]
        )
        suggestions[artist].append((distance, candidate))
        assert rank == len(suggestions[artist])
    for artist, neighbours in adjacency.items():
        assert suggestions[artist] == sorted(set(suggestions[artist]))
        assert len(suggestions[artist]) == min(5, len(adjacency) - 1 - len(neighbours))


def test_suggestions_are_independent_of_partition_count(spark, sample):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = collect_tuples(
            network.suggest_collaborators(spark, sample)
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_tuples(network.suggest_collaborators(spark, sample))
            == single_partition_rows
        )


def test_embed_artists_does_not_shuffle_a_vector_per_edge(spark):
    rng = random.Random(0)
    communities = [[f"{c}-{n}" for n in range(24)] for c in range(60)]
    credits = [
        ";".join(rng.sample(community, 4))
        for community in communities
        for _ in range(60)
    ]
    tracks_df = make_listings_df(spark, [{"artists": credit} for credit in credits])
    graph = build_collaboration_graph(tracks_df)
    force_shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, force_shuffle_conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: embed_artists(tracks_df, graph)
        )
    assert 0 < shuffle_bytes <= 400 * graph.edge_count


def test_edge_blocks_process_each_edge_once_when_hubs_are_split(spark, no_broadcast):
    edges = [(0, n) for n in range(1, 40)] + [(n, n + 1) for n in range(1, 49)]
    adjacency = np.eye(50)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = 1
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "a long, b long, weight long"
    )
    blocks = EdgeBlocks(Graph.from_edges(edges_df))
    vectors = np.random.default_rng(0).normal(size=(50, 2))
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "node long, vector array<double>"
    )

    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    nodes, means = zip(*collect_tuples(blocks.averaged(vectors_df, axes=2, steps=2)))
    assert nodes == tuple(range(50)) and np.allclose(
        means, transition @ transition @ vectors, atol=1e-12
    )
    expected = [
        (a, b, vectors[a].tolist(), vectors[b].tolist())
        for a, b in np.argwhere(adjacency).tolist()
    ]
    assert collect_tuples(blocks.at_both_ends(vectors_df)) == expected


@pytest.mark.parametrize("job", [network.artist_components, network.artist_influence])
def test_iterative_jobs_release_intermediate_tables(spark, tmp_path, job):
    data_dir = write_catalogue(
        tmp_path, tracks=[{"artists": f"{n};{n + 1}"} for n in range(300)]
    )
    scratch_dir = Path(get_scratch_folder(spark).removeprefix("file:"))
    staged_before = set(scratch_dir.glob("stage-*"))
    assert job(spark, data_dir).count() == 301
    assert len(set(scratch_dir.glob("stage-*")) - staged_before) <= 2


def test_suggestions_recover_held_out_collaborations(spark, data_root, tmp_path):
    tracks = (
        connect_duckdb(data_root / "sf0.1")
        .sql("FROM tracks")
        .to_arrow_table()
        .to_pylist()
    )
    edges = {
        tuple(names)
        for row in tracks
        if len(names := parse_artists(row["artists"])) == 2
    }
    held_out = {edge for edge in edges if zlib.crc32(";".join(edge).encode()) % 8 == 0}
    train = [
        r
        for r in tracks
        if held_out.isdisjoint(itertools.combinations(parse_artists(r["artists"]), 2))
    ]
    data_dir = write_catalogue(tmp_path, tracks=train)
    adjacency = build_adjacency(data_dir)
    test_pairs = [
        pair
        for edge in held_out
        if adjacency.keys() >= set(edge)
        for pair in (edge, edge[::-1])
    ]

    suggestions_df = network.suggest_collaborators(spark, data_dir)
    suggested_pairs = set(collect_tuples(suggestions_df, "artist", "suggested_artist"))
    top_by_degree = sorted(adjacency, key=lambda artist: -len(adjacency[artist]))[:5]
    recall = np.mean([pair in suggested_pairs for pair in test_pairs])
    assert recall >= 0.15
    assert recall >= 3 * np.mean(
        [collaborator in top_by_degree for _, collaborator in test_pairs]
    )
