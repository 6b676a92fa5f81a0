import hashlib
import random

import pyarrow as pa
import pytest

from fleetlake.llm.reports import word_dedup_report
from fleetlake.llm.scratch import ScratchTables
from fleetlake.llm.substring_dedup import compact, remove_repeated_words
from tests.llm.brute_force import without_repeated_words
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_base_df,
    read_exported_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def test_compact_merges_only_non_branching_paths(spark):
    chain = [(0, edge - 1, edge, edge, edge + 1, 1, 2) for edge in range(1, 12)]
    fragments_after_merge = [(0, 0, 12, 15, 0, 4, 4)]
    fragments_after_fork = [(0, 15, 16, 17, 0, 2, 2), (0, 15, 30, 30, 0, 1, 2)]
    column_names = ["anchor", "before", "first", "last", "after", "n_edges", "n_rows"]
    column_types = dict.fromkeys(column_names, pa.int64())
    fragments_df = make_base_df(
        spark, chain + fragments_after_merge + fragments_after_fork, **column_types
    )
    with ScratchTables() as scratch:
        path_lengths = dict(
            collect_sorted_rows(compact(fragments_df, scratch), "first", "n_edges")
        )
    assert path_lengths == {1: 11, 12: 4, 16: 2, 30: 1}


@pytest.mark.parametrize("docs", [generate_edge_case_documents(), []])
def test_handles_edge_cases_and_empty_input(spark, docs):
    deduped_df = remove_repeated_words(make_df(spark, docs))
    assert collect_sorted_rows(deduped_df, *COLUMNS) == sort_rows(
        without_repeated_words(docs, 35)
    )


def test_handles_highly_branched_graph_and_skewed_anchors(spark, as_if_large):
    rng = random.Random(6)
    docs = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(70))))
        for doc_id in range(300)
    ]
    docs += [(doc_id, " ".join("ponmlkjihgfe")) for doc_id in range(300, 500)]
    deduped_df = remove_repeated_words(
        make_df(spark, docs), 8, edges_per_shard=500, max_crowd=150
    )
    assert collect_sorted_rows(deduped_df, *COLUMNS) == sort_rows(
        without_repeated_words(docs, 8)
    )


def test_export_matches_brute_force(spark, medium_export):
    expected = without_repeated_words(read_exported_rows(medium_export), 35)
    report_df = word_dedup_report(spark, medium_export)
    digests = sort_rows(
        (*row, hashlib.sha256(kept_text.encode()).hexdigest())
        for *row, kept_text in expected
    )
    assert collect_sorted_rows(report_df, *report_df.columns) == digests
