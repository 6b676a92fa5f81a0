import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetlake.llm.reports import shard_plan_report
from fleetlake.llm.sharding import assign_shards, write_shards
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    generate_edge_case_documents,
    read_exported_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
)


def compute_expected_shards(docs, n_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in docs]
    doc_sizes.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    total_bytes = sum(size for _, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    for doc_id, size in doc_sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        yield doc_id, size, shard, shard_counts[shard]
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1


@pytest.mark.parametrize(
    "docs", [generate_edge_case_documents() + [(7, "copy")] * 300, []]
)
def test_shards_are_assigned_by_cumulative_size(spark, as_if_large, docs):
    sharded_df = assign_shards(make_df(spark, docs), 40)
    expected = sort_rows(compute_expected_shards(docs, 40))
    assert (
        collect_sorted_rows(sharded_df, "doc_id", "size", "shard", "slot") == expected
    )


def test_written_shards_are_sorted_by_doc_id(spark, as_if_large, tmp_path):
    rng = random.Random(2)
    docs = [(doc_id, "x" * rng.randrange(200)) for doc_id in range(300)]
    write_shards(assign_shards(make_df(spark, docs[::-1]), 3), str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    written_docs = [
        (r["doc_id"], r["text"])
        for file in files
        for r in pq.read_table(file).to_pylist()
    ]
    assert written_docs == docs


def test_export_shards_are_balanced_without_python_udfs(spark, medium_export):
    shard_plan_df = shard_plan_report(spark, medium_export)
    assert not any(
        node in get_physical_plan(shard_plan_df)
        for node in ("Python", "Arrow", "ExistingRDD")
    )
    rows = collect_sorted_rows(shard_plan_df, "doc_id", "text_crc32", "size", "shard")
    checksums = [
        (doc_id, zlib.crc32(text.encode()))
        for doc_id, text in read_exported_rows(medium_export)
    ]
    assert [row[:2] for row in rows] == sort_rows(checksums)
    shard_sizes = Counter()
    for *_, size, shard in rows:
        shard_sizes[shard] += size
    max_doc_size = max(row[2] for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max_doc_size
        for shard in range(40)
    )
