"""Tests for SimHash fingerprints and grouping, using an all-pairs comparison as the reference."""

import random
from itertools import pairwise

import pytest
import xxhash

from tests.llm.support import make_documents, generate_text, load_sample_texts
from tests.support import sort_rows, collect_rows, table
from uptake.llm import corpus, queries, simhash
from uptake.llm.components import find_component_roots


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hash_bits)),
        2,
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def reference_simhash_dedup(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_by_hamming_distance(set(fingerprints), 3)
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), fp in zip(rows, fingerprints):
        yield doc_id, fp, min(
            (
                other_id
                for other_id, other_fp in docs_with_ids
                if other_fp in groups[fp]
            ),
            default=None,
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_half_radius_hamming_balls_match_all_pairs_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 7, 2**64 - 1, 2**61 - 1}
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(3):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fp)
    signed_df = table(
        spark, "fingerprint long", [((fp ^ 2**63) - 2**63,) for fp in fingerprints]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_near_duplicate_edges(signed_df, distance).collect()
    ]
    assert connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_finds_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path_nodes, star_nodes, random_nodes = (
        rng.sample(range(n, n + 999), 40) for n in (-999, 0, 999)
    )
    edges = [*pairwise(path_nodes), *((star_nodes[0], node) for node in star_nodes)]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(30)]
    components = connected_components([*path_nodes, *star_nodes, *random_nodes], edges)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_rows(find_component_roots(table(spark, "a long, b long", edges * 2)))
        == expected
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "É a",
        "é a",
        long_text,
        f"{long_text} and more",
    ]
    rows = [
        *enumerate(texts),
        (3, "One"),
        (5, "another text"),
        (None, "one"),
        (None, "alone"),
    ]
    documents = make_documents(spark, rows)
    result = simhash.near_duplicate_groups(documents).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, root) for doc_id, fp, root in result
    ) == sort_rows(reference_simhash_dedup(rows))
    expected = [rows[n] for n in (0, 3, 5, 6, 7, 8, 11, 13)]
    assert collect_rows(simhash.drop_near_duplicates(documents)) == collect_rows(
        make_documents(spark, expected)
    )


def test_duplicate_rows_are_partially_aggregated_before_join_shuffle(spark):
    rows = [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
    with corpus.temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = simhash.drop_near_duplicates(
            make_documents(spark, rows * 200 + [(3, rows[0][1])])
        )
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.index("SortMergeJoin")
            < plan.index("Exchange")
            < plan.index("partial_first")
        )
        assert plan.count("Exchange") == 2
        assert collect_rows(result) == collect_rows(make_documents(spark, rows))


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_matches_reference_on_sample_documents(spark, data_dir):
    expected = reference_simhash_dedup(sorted(load_sample_texts(data_dir).items()))
    assert collect_rows(queries.simhash_groups(spark, data_dir)) == [
        (doc_id, f"{fp:016x}", root) for doc_id, fp, root in expected
    ]
