import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fleetlake.llm.induced_sort import build_plcp_array, build_suffix_array
from fleetlake.llm.reports import byte_dedup_report
from fleetlake.llm.skew import salted_join
from fleetlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import (
    generate_edge_case_documents,
    read_exported_rows,
    make_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 5))
def test_induced_sort_matches_naive_suffix_sort(symbols, copies):
    text = [*symbols * copies, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(text)).tolist() == suffix_array
    assert build_plcp_array(np.array(text), np.array(suffix_array))[
        suffix_array
    ].tolist() == [0, *lcp]


def collect_dedup_results(deduped_df):
    span_counts_df = deduped_df.withColumn("n_spans", size("removed"))
    return collect_sorted_rows(
        span_counts_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    )


@pytest.mark.parametrize("docs", [generate_edge_case_documents(), []])
def test_handles_edge_cases_and_empty_input(spark, docs):
    deduped_df = remove_repeated_bytes(make_df(spark, docs))
    assert collect_dedup_results(deduped_df) == sort_rows(
        without_repeated_bytes(docs, 200)
    )


def test_duplicate_span_can_end_mid_character_but_not_cross_documents(spark):
    docs = [(1, "abcé"), (2, "abcè"), (3, "wx"), (4, "yz"), (5, "wxyz")]
    deduped_df = remove_repeated_bytes(make_df(spark, docs), min_bytes=4)
    assert [row[-1] for row in collect_dedup_results(deduped_df)] == [
        b"\xa9",
        b"\xa8",
        b"wx",
        b"yz",
        b"wxyz",
    ]


def test_handles_passage_too_frequent_for_one_shard(spark, as_if_large):
    rng = random.Random(4)
    passage = generate_text(rng, 12)
    docs = [
        (doc_id, f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}")
        for doc_id in range(400)
    ]
    docs += [(doc_id, docs[0][1]) for doc_id in range(400, 600)]
    deduped_df = remove_repeated_bytes(
        make_df(spark, docs), min_bytes=40, shard_bytes=2000
    )
    assert collect_dedup_results(deduped_df) == sort_rows(
        without_repeated_bytes(docs, 40)
    )


def test_duplicate_spans_are_aggregated_per_piece_before_join(
    spark, as_if_large, monkeypatch
):
    max_rows_per_key = []

    def salted_join_spy(left_df, right_df, keys, *args, **kwargs):
        if keys == ["piece"]:
            max_rows_per_key.append(
                right_df.groupBy(keys).count().agg(F.max("count")).first()[0]
            )
        return salted_join(left_df, right_df, keys, *args, **kwargs)

    monkeypatch.setattr("fleetlake.llm.suffix_dedup.salted_join", salted_join_spy)
    rng = random.Random(5)
    passage = generate_text(rng, 12)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(60)
    ]
    docs = list(enumerate(texts + texts[:1] * 150))
    deduped_df = remove_repeated_bytes(
        make_df(spark, docs), min_bytes=40, shard_bytes=2000
    )
    assert collect_dedup_results(deduped_df) == sort_rows(
        without_repeated_bytes(docs, 40)
    )
    assert len(max_rows_per_key) > 1 and set(max_rows_per_key) == {1}


def test_export_matches_brute_force(spark, small_export):
    expected = without_repeated_bytes(read_exported_rows(small_export), 200)
    report_df = byte_dedup_report(spark, small_export)
    digests = sort_rows(
        (*row[:-1], hashlib.sha256(row[-1]).hexdigest()) for row in expected
    )
    assert collect_sorted_rows(report_df, *report_df.columns) == digests
