import random

import pyarrow as pa
from pyspark.sql.functions import col

from fleetlake.llm.blocklist import learn_blocklist
from fleetlake.llm.quality import abusive, apply_rules
from fleetlake.llm.reports import read_corpus
from tests.llm.corpora import (
    read_exported_rows,
    make_df,
    generate_text,
    collect_sorted_rows,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_learns_only_words_in_multiple_distinct_toxic_documents(spark):
    # "Grôk" and "zorp" are insults made up for the test.
    toxic_docs = [
        (1, "you Grôk!"),
        (2, "a grôk, you"),
        (3, f"{generate_text(random.Random(1), 30_000)} GRÔK"),
    ]
    duplicate_docs = [(doc_id, "you zorp") for doc_id in (4, 4, 5, 6)]
    other_docs = [
        (7, "thank you"),
        (8, None),
        (9, ""),
        (None, "grôk"),
        (10, "grôk unlabelled"),
    ]
    labels = [(doc_id, int(doc_id < 7)) for doc_id in range(1, 10)]
    labels += [(1, 0), (2, 1), (None, 0), (10, None)]
    docs_df = make_df(spark, toxic_docs + duplicate_docs + other_docs)
    assert learn_blocklist(docs_df, make_labels_df(spark, labels)) == ["grôk"]
    assert (
        learn_blocklist(docs_df, make_labels_df(spark, labels), sample_labels=2) == []
    )


def test_toxic_near_duplicates_do_not_blocklist_common_words(spark):
    # "Zorp" is an insult made up for the test.
    docs = [(doc_id, f"nice weather zorp {'x' * doc_id}") for doc_id in range(1, 60)]
    labels = [(0, 0)] + [(doc_id, 1) for doc_id, _ in docs]
    blocklist = learn_blocklist(
        make_df(spark, [*docs, (0, "nice weather")]), make_labels_df(spark, labels)
    )
    assert blocklist == ["zorp"]


def test_blocklist_is_empty_without_documents_labels_or_clean_examples(spark):
    docs = [(1, "a b"), (2, "a c"), (3, "a d")]
    labels = [(1, 1), (2, 1), (3, 1)]
    for doc_rows, label_rows in (([], labels), (docs, []), (docs, labels)):
        assert (
            learn_blocklist(make_df(spark, doc_rows), make_labels_df(spark, label_rows))
            == []
        )
    assert (
        collect_sorted_rows(
            apply_rules(make_df(spark, docs), {"none": abusive([])}), "kept"
        )
        == [(True,)] * 3
    )


def test_drops_toxic_and_keeps_clean_holdout_documents(spark, large_export):
    docs_df = read_corpus(spark, large_export)
    is_holdout = col("doc_id") % 5 == 0
    blocklist = learn_blocklist(
        docs_df, read_corpus(spark, large_export, "labels").filter(~is_holdout)
    )
    result_df = apply_rules(docs_df.filter(is_holdout), {"abusive": abusive(blocklist)})
    kept_by_id = dict(collect_sorted_rows(result_df, "doc_id", "kept"))
    labels = read_exported_rows(large_export, "labels", ("doc_id", "toxic"))
    clean_kept_flags, toxic_kept_flags = (
        [
            kept_by_id[doc_id]
            for doc_id, label in labels
            if doc_id in kept_by_id and label == target_label
        ]
        for target_label in (0, 1)
    )
    assert sum(clean_kept_flags) > 0.995 * len(clean_kept_flags)
    assert sum(toxic_kept_flags) < 0.1 * len(toxic_kept_flags)
