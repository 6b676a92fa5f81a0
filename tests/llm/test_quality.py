import random

from pyspark.sql.functions import assert_true, length, lit

from fleetlake.llm.quality import Formula, apply_rules, order_rules, plan_rule_order
from fleetlake.llm.reports import quality_report
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    read_exported_rows,
    make_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force_on_edge_cases(spark):
    docs = [
        *generate_edge_case_documents(),
        (50, "a a a a a a"),
        (51, "a b c d e"),
        (52, "#x\n \n#x\n \n#x "),
    ]
    result_df = apply_rules(
        make_df(spark, docs).withColumn("kept", lit("stale")), report=COUNT_COLUMNS
    )
    expected = sort_rows(
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in docs
    )
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS) == expected
    assert (
        collect_sorted_rows(result_df.filter("n_words = 0"), "kept") == [(False,)] * 4
    )


def test_each_rule_rejects_violating_document(spark):
    rng = random.Random(1)
    clean_text = generate_text(rng, 100)
    # Synthetic low-quality and abusive text, keyed by the rule expected to reject it.
    texts_by_rule = {
        None: clean_text + " Take out the trash.",
        "too_short": generate_text(rng, 9),
        "repetitive": clean_text + " " + clean_text,
        "stuttering": " ".join(word for word in clean_text.split() for _ in range(2)),
        "symbols": clean_text.replace(" ", " #", 20),
        "duplicate_lines": clean_text + "\nBuy now\nBuy now\nBuy now",
        "shouting": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "odd_word_length": " ".join(
            generate_text(rng, 9).replace(" ", "") for _ in range(20)
        ),
        "abusive": clean_text + " You stupid IDIOTS!",
    }
    result_df = apply_rules(make_df(spark, list(enumerate(texts_by_rule.values()))))
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by") == list(
        enumerate(texts_by_rule)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cost_seconds = {"slow": 10.0, "cheap": 1.0, "twin": 1.1, "rare": 2.0}
    outcome_counts = {
        frozenset({"slow", "cheap", "twin"}): 40,
        frozenset({"slow"}): 20,
        frozenset({"rare"}): 6,
        frozenset(): 34,
    }
    plan = order_rules(cost_seconds, outcome_counts)
    assert [step.rule for step in plan] == ["cheap", "rare", "slow", "twin"]
    assert [step.selectivity for step in plan] == [0.4, 0.1, 20 / 54, 0]


def test_rules_short_circuit_after_first_rejection(spark):
    docs_df = make_df(
        spark, [(doc_id, "junk") for doc_id in range(999)] + [(999, "trap")]
    )
    rules = {
        "guarded": Formula(
            ("text",), lambda text: assert_true(text != "trap").isNotNull()
        ),
        "strict": Formula(("text",), lambda text: length(text) == 4),
    }
    plan = plan_rule_order(docs_df, rules, sample_rows=10)
    assert [step.rule for step in plan] == ["strict", "guarded"]
    assert set(
        collect_sorted_rows(apply_rules(docs_df, rules, sample_rows=10), "rejected_by")
    ) == {("strict",)}


def test_handles_empty_input(spark):
    assert apply_rules(make_df(spark, [])).count() == 0


def test_report_agrees_with_labels_without_python_udfs_or_shuffle(spark, medium_export):
    report_df = quality_report(spark, medium_export)
    assert not any(
        node in get_physical_plan(report_df) for node in ("Python", "Arrow", "Exchange")
    )
    kept_by_doc_id = dict(collect_sorted_rows(report_df, "doc_id", "kept"))
    labels = read_exported_rows(medium_export, "labels", ("doc_id", "quality", "toxic"))
    clean_kept_flags = [
        kept_by_doc_id[doc_id]
        for doc_id, quality, toxic in labels
        if quality and not toxic
    ]
    low_quality_kept_flags = [
        kept_by_doc_id[doc_id] for doc_id, quality, _ in labels if not quality
    ]
    assert sum(clean_kept_flags) > 0.95 * len(clean_kept_flags)
    assert sum(low_quality_kept_flags) < 0.05 * len(low_quality_kept_flags)
