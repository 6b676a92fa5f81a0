import random

import pyarrow as pa
import pytest

from fleetlake.llm.components import find_connected_components
from fleetlake.llm.reports import near_duplicate_report
from fleetlake.llm.scratch import ScratchTables
from fleetlake.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import find_near_duplicate_pairs, simhash, smallest_reachable
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_base_df,
    read_exported_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
)


def compute_expected_groups(docs):
    fingerprints = [simhash(text) for _, text in docs]
    roots = smallest_reachable(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    doc_ids_by_root = {}
    for (doc_id, _), fp in zip(docs, fingerprints, strict=True):
        doc_ids_by_root.setdefault(roots[fp], []).extend({doc_id} - {None})
    return [
        (row[0], fp, min(doc_ids_by_root[roots[fp]], default=None))
        for row, fp in zip(docs, fingerprints)
    ]


@pytest.mark.parametrize("docs", [generate_edge_case_documents(long_words=70_000), []])
def test_handles_edge_cases_and_empty_input(spark, as_if_large, docs):
    groups_df = find_near_duplicate_groups(make_df(spark, docs))
    actual = collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, signed_fp % 2**64, component_id)
        for doc_id, signed_fp, component_id in actual
    ) == sort_rows(compute_expected_groups(docs))


def test_keeps_one_row_per_near_duplicate_group(spark):
    docs = [
        (4, "A b c"),
        (3, "a  B c"),
        (3, "a  B c"),
        (None, "a b c"),
        (None, "other"),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, [*docs, (8, None), (9, "")]))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, "a  B c"),
        (8, None),
        (None, "other"),
    ]


@pytest.mark.parametrize(("distance", "max_cell"), [(2, 1000), (2, 3), (3, 20), (1, 3)])
def test_bucket_splitting_preserves_connected_components(
    spark, as_if_large, distance, max_cell
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    while len(fingerprints) < 700:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints[:40]) ^ flip_mask)
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = make_df(
        spark, [(fp,) for fp in fingerprints], fingerprint=pa.int64()
    )
    with ScratchTables() as scratch:
        edges = collect_sorted_rows(
            find_similarity_edges(fingerprints_df, distance, max_cell, scratch),
            "one",
            "other",
        )
    expected = smallest_reachable(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert smallest_reachable(fingerprints, edges) == expected


def test_connected_components_of_long_path_and_star_graphs(spark, as_if_large):
    nodes = random.Random(7).sample(range(-500, 500), 700)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:]),
    ]
    edges_df = make_base_df(spark, edges, a=pa.int64(), b=pa.int64())
    with ScratchTables() as scratch:
        roots = collect_sorted_rows(
            find_connected_components(edges_df, scratch), "node", "root"
        )
    expected = smallest_reachable(nodes, edges)
    assert roots == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_export_matches_brute_force(spark, small_export):
    expected = sort_rows(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in compute_expected_groups(
            read_exported_rows(small_export)
        )
    )
    report_df = near_duplicate_report(spark, small_export)
    assert (
        collect_sorted_rows(report_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
