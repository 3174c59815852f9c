"""Tests for SimHash fingerprints, near-duplicate links and groups against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import jobs, simhash
from riskframe.llm.components import connected_components
from riskframe.session import session_settings
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_tables


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def near_copies():
    rng, texts = random.Random(3), []
    for _ in range(6):
        words = generate_text(rng, 600).split()
        for _ in range(8):
            words[rng.randrange(600)] = "Edited"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    return [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\x0bwords",
        "É a b",
        "é a b",
        *texts,
        *[texts[0]] * 40,
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_groups_match_brute_force(request, session, near_copies, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(near_copies)
        ],
    )
    fingerprints = dict(enumerate(map(plain_simhash, near_copies)))
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= 3
    ]
    assert {
        hamming_distance(fingerprints[src], fingerprints[dst]) for src, dst in edges
    } == {0, 1, 2, 3}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert (
        sorted(
            jobs.simhash_groups(request.getfixturevalue(session), data_dir).collect()
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_links_connect_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))):
        bit_flips = [
            rng.sample([0, 1, 31, 32, 33, 62, 63], rng.randint(0, radius + 1))
            for _ in range(3)
        ]
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    edges = simhash.find_near_duplicate_links(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"), radius
    ).collect()
    assert len(set(edges)) == len(edges) and all(
        0 < hamming_distance(*edge) <= radius for edge in edges
    )
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_connected_components_resolves_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
        (chain[0], chain[1]),
    ]
    rng.shuffle(edges)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            create_local_dataframe(spark, edges, "one long, other long"), 50
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_connected_components_deduplicates_nodes_across_partitions(spark):
    partition_dfs = [
        create_local_dataframe(spark, edges, "one long, other long").coalesce(1)
        for edges in ([(3, 1)], [(3, 2), (2, 1)])
    ]
    with session_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        assert sorted(
            connected_components(partition_dfs[0].union(partition_dfs[1])).collect()
        ) == [(2, 1), (3, 1)]


def test_connected_components_merges_across_single_edge_contraction_batches(spark):
    edges_df = create_local_dataframe(
        spark, [(9, 1), (9, 2), (9, 3)], "one long, other long"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert sorted(connected_components(edges_df, 1).collect()) == [
            (2, 1),
            (3, 1),
            (9, 1),
        ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deduplication_keeps_one_row_per_group(request, session):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (None, "a b c"),
        (None, "alone"),
        (8, None),
        (9, ""),
        (5, "own"),
    ]
    docs = create_local_dataframe(
        request.getfixturevalue(session), rows, "doc_id long, text string"
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("fingerprint", "member", "row", "leads")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, "A B C"), (5, "own"), (8, None), (None, "alone")]
    assert sorted(deduplicated_df.collect(), key=str) == [
        (*row, *docs.columns[2:]) for row in expected
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = create_local_dataframe(
        spark,
        [(4, "x", 0), (4, "x", 0), (None, "x", 0)],
        "doc_id long, text string, component_id int",
    )
    assert [
        row.component_id for row in simhash.near_duplicate_groups(docs).collect()
    ] == [4, 4, 4]
    for operator in (simhash.near_duplicate_groups, simhash.drop_near_duplicates):
        assert operator(documents(spark, [])).collect() == []
