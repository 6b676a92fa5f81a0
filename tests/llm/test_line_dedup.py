import random

import pyarrow as pa
import pytest

from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.line_suffixes import compute_lcp, sort_suffixes
from fleetlake.llm.reports import line_dedup_report
from fleetlake.llm.scratch import ScratchTables
from tests.llm.brute_force import without_repeated_lines
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_base_df,
    read_exported_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def test_builds_suffix_and_lcp_arrays_for_single_document(spark):
    rows = [(b"key", line, letter) for line, letter in enumerate("ississippi")]
    lines_df = make_base_df(
        spark, rows, doc_key=pa.binary(), line=pa.int32(), line_id=pa.string()
    )
    with ScratchTables() as scratch:
        suffix_array = sort_suffixes(lines_df, scratch)
        suffix_starts = [
            line
            for _, line in collect_sorted_rows(suffix_array.suffixes, "rank", "line")
        ]
        lcp_by_rank = dict(
            collect_sorted_rows(compute_lcp(suffix_array), "rank", "lcp")
        )
    assert suffix_starts == [9, 6, 3, 0, 8, 7, 5, 2, 4, 1]
    assert lcp_by_rank == {1: 1, 2: 1, 3: 4, 5: 1, 7: 2, 8: 1, 9: 3}


def test_deduplicates_overlapping_runs_across_blocks(spark, as_if_large):
    rng = random.Random(3)
    lines = ["", "ok", "four", "eleven char"]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    rng.shuffle(docs)
    deduped_df = remove_repeated_lines(
        make_df(spark, docs), min_chars=20, entries_per_block=7
    )
    assert collect_sorted_rows(deduped_df, *COLUMNS) == sort_rows(
        without_repeated_lines(docs, 20)
    )


def test_removes_short_duplicates_and_preserves_paragraph_breaks(spark):
    # The texts and their licence line are synthetic test data.
    first = "One\n\nTwo\nReleased under the MIT License.\nThree\n \nFour\nx"
    second = "Five\n\nSix\nReleased under the MIT License.\nSeven\n \nEight\nx"
    deduped_df = remove_repeated_lines(make_df(spark, [(1, first), (2, second)]))
    expected_second = "Five\n\nSix\nSeven\n \nEight"
    assert collect_sorted_rows(deduped_df, *COLUMNS) == [
        (1, 8, 0, first),
        (2, 8, 2, expected_second),
    ]


@pytest.mark.parametrize(
    "docs", [generate_edge_case_documents() + [(60, "again and again\n" * 20)], []]
)
def test_handles_edge_case_rows_and_empty_input(spark, docs):
    deduped_df = remove_repeated_lines(make_df(spark, docs))
    assert collect_sorted_rows(deduped_df, *COLUMNS) == sort_rows(
        without_repeated_lines(docs)
    )


def test_export_matches_brute_force(spark, medium_export):
    expected = sort_rows(without_repeated_lines(read_exported_rows(medium_export)))
    assert (
        collect_sorted_rows(line_dedup_report(spark, medium_export), *COLUMNS)
        == expected
    )
