import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id

import corpus_pipeline
from fleetlake.llm import reports
from fleetlake.llm.scratch import save
from fleetlake.llm.skew import n_rows, salted_join
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_df,
    generate_text,
    collect_sorted_rows,
)


def export(spark, export_dir, docs, benchmark_items):
    docs_df = make_df(spark, docs).withColumn("n_chars", length("text").cast("bigint"))
    conflicting_columns = dict.fromkeys(
        ("kept", "n_removed", "contaminated"), lit("mine")
    )
    docs_df.withColumns(conflicting_columns).write.parquet(
        f"{export_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, benchmark_items, item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{export_dir}/benchmark.parquet")
    return str(export_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(10)
    body, footer, question, other_body = (
        generate_text(rng, n) for n in (3000, 15, 30, 50)
    )
    docs = [
        (1, f"{body}\n{footer}"),
        (2, "far too short"),
        (3, f"{body}\n{footer}"),
        (4, f"{other_body}\n{footer}"),
        (5, f"{body} {footer} more"),
        (6, f"{generate_text(rng, 40)} {question}"),
        (7, None),
    ]
    export_dir = export(spark, tmp_path, docs, [(0, question)])
    df = spark.read.parquet(f"{export_dir}/documents.parquet")
    input_dtypes, doc_ids_by_stage = df.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        df = save(stage(spark, df, export_dir))
        assert df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        )
    assert doc_ids_by_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4]]
    assert collect_sorted_rows(df, "doc_id", "text", "n_chars", "kept")[1] == (
        4,
        other_body,
        len(other_body),
        "mine",
    )


@pytest.mark.parametrize("docs", [generate_edge_case_documents(), []])
def test_run_handles_edge_cases_and_empty_input(spark, tmp_path, docs):
    packed_df = corpus_pipeline.run(
        spark, export(spark, tmp_path, docs, [(None, None)])
    )
    doc_ids = [
        doc_id
        for doc_id, piece in collect_sorted_rows(packed_df, "doc_id", "piece")
        if piece == 0
    ]
    if docs:
        assert (doc_ids.count(34), doc_ids.count(38), doc_ids.count(30)) == (2, 1, 0)
        assert None in doc_ids
    else:
        assert not doc_ids


@pytest.mark.parametrize(
    "report",
    [
        reports.page_texts,
        reports.benchmark_overlaps,
        reports.secret_spans,
        reports.packed_pieces,
    ],
)
def test_invalid_utf8_does_not_fail_python_tasks(spark, tmp_path, report):
    # Synthetic text that is deliberately not valid UTF-8.
    invalid_utf8 = lit(b"caf\xe9 \xff").cast("string")
    id_columns = dict.fromkeys(("doc_id", "page_id", "item_id"), col("id"))
    df = spark.range(1).withColumns(
        id_columns | dict.fromkeys(("text", "html", "url", "source"), invalid_utf8)
    )
    for table in ("documents", "pages", "benchmark"):
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert report(spark, str(tmp_path)).toArrow().num_rows == 1


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, save(skewed_df.groupBy("key").agg(n_rows())), ["key"], ["id"]
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 11_000
