import random
from itertools import combinations

import pyarrow as pa
import pytest

from fleetlake.llm import decontamination
from fleetlake.llm.decontamination import (
    SpacedSeeds,
    flag_contamination,
    tokenize_normalized,
)
from fleetlake.llm.reports import benchmark_overlaps
from tests.llm.brute_force import find_overlap_positions
from tests.llm.corpora import (
    generate_edge_case_documents,
    read_exported_rows,
    make_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "contaminated", "item_ids", "n_overlap_words")


def run_flag_contamination(spark, docs, items):
    benchmark_df = make_df(spark, items, item_id=pa.int64(), text=pa.string())
    return collect_sorted_rows(
        flag_contamination(make_df(spark, docs), benchmark_df), *COLUMNS
    )


def flag_contamination_brute_force(docs, items):
    items = [(item_id, tokenize_normalized(text or "")) for item_id, text in items]
    for doc_id, text in docs:
        tokens = tokenize_normalized(text or "")
        overlaps = [
            (item_id, find_overlap_positions(tokens, item)) for item_id, item in items
        ]
        all_positions = set().union(*(positions for _, positions in overlaps))
        matched_ids = sorted(
            {item_id for item_id, positions in overlaps if positions} - {None}
        )
        yield doc_id, bool(all_positions), matched_ids, len(all_positions)


def test_tokenizer_normalizes_case_punctuation_and_compatibility_forms():
    assert (
        tokenize_normalized("“Don’t—STOP”, ﬁve_2 Été!")
        == "don t stop five 2 été".encode().split()
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("1111111",))


def test_allows_at_most_two_mismatches_in_thirteen_words(spark, as_if_large):
    item_tokens = [f"word{i}" for i in range(13)]
    mismatch_cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            doc_id,
            " ".join(
                "other" if i in mismatches else word
                for i, word in enumerate(item_tokens)
            ),
        )
        for doc_id, mismatches in enumerate(mismatch_cases)
    ]
    actual = {
        row[0]: row[1]
        for row in run_flag_contamination(spark, docs, [(1, " ".join(item_tokens))])
    }
    assert actual == {
        doc_id: len(mismatches) == 2 for doc_id, mismatches in enumerate(mismatch_cases)
    }


@pytest.mark.parametrize("filter_bytes", [decontamination.MAX_FILTER_BYTES, 8])
def test_edge_cases_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    docs = generate_edge_case_documents()
    long_doc_tokens = docs[-2][1].split()
    items = [
        (1, " ".join(long_doc_tokens[-30:]).upper()),
        (1, " ".join(long_doc_tokens[-30:]).upper()),
        (
            2,
            " ".join(
                word if i % 6 else "changed"
                for i, word in enumerate(long_doc_tokens[:50])
            ),
        ),
        (3, " ".join(long_doc_tokens[100:108])),
        (4, " ".join(long_doc_tokens[200:206])),
        (5, generate_text(random.Random(8), 40)),
        (6, None),
        (7, ""),
        (None, "ha ho " * 8),
    ]
    assert run_flag_contamination(spark, docs, items) == sort_rows(
        flag_contamination_brute_force(docs, items)
    )


def test_short_items_require_full_match(spark):
    items = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in range(1, 8)]
    filler = generate_text(random.Random(9), 20)
    docs = []
    expected = []
    for n, item in items:
        for text in (
            item,
            f"So: {item.upper()}!",
            f"{item} {filler}",
            f"{filler} {item} {filler}",
        ):
            expected.append((len(docs), True, [n], n))
            docs.append((len(docs), text))
        expected.append((len(docs), False, [], 0))
        docs.append((len(docs), f"{filler} {item}changed {filler}"))
    assert run_flag_contamination(spark, docs, items) == sort_rows(expected)


def test_empty_corpus_and_empty_benchmark(spark):
    assert run_flag_contamination(spark, [], [(1, "a b c d e f g h")]) == []
    assert run_flag_contamination(spark, [(1, "a b c d e f g h")], []) == [
        (1, False, [], 0)
    ]


def test_export_matches_brute_force(spark, small_export):
    items = read_exported_rows(small_export, "benchmark", ("item_id", "text"))
    reference_rows = flag_contamination_brute_force(
        read_exported_rows(small_export), items
    )
    expected = [
        (doc_id, contaminated, len(ids), n)
        for doc_id, contaminated, ids, n in reference_rows
    ]
    report_df = benchmark_overlaps(spark, small_export)
    assert collect_sorted_rows(report_df, *report_df.columns) == sort_rows(expected)
