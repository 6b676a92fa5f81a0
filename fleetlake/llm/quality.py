"""Heuristic quality filters that short-circuit on a document's first failed rule.

Each rule's cost and selectivity are estimated on a sample. Rules then run in descending order of
rejections per second, and each measure is computed lazily by the first rule that needs it.
"""

import time
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.llm.blocklist import INSULTS, terms
from fleetlake.llm.documents import (
    WORD_PATTERN,
    let,
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
    words,
)
from fleetlake.llm.scratch import ScratchTables

REPEAT_WINDOW = 5
SAMPLE_ROWS = 1000

_MIN_COST_SECONDS = 0.001

MeasureColumns = Mapping[str, Column]


@dataclass(frozen=True)
class Formula:
    """A column expression computed from named measures or from ``text``."""

    needs: tuple[str, ...]
    compute: Callable[..., Column]

    def of(self, measures: MeasureColumns) -> Column:
        """Build the column expression from its dependencies in ``measures``."""
        return self.compute(*(measures[name] for name in self.needs))


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among documents that reach it."""

    rule: str
    seconds: float
    selectivity: float


def _regex_count_formula(pattern: str) -> Formula:
    return Formula(
        ("text",), lambda text: regexp_count(text, lit(pattern)).cast("bigint")
    )


def _array_size(items: Column) -> Column:
    return size(items).cast("bigint")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must also order them by key."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), filter_to_duplicates)


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, comparing text only when hashes match."""

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def decode_candidate(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        with_starts = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32) + start
        )
        candidates = _items_with_duplicate_keys(
            with_starts, lambda packed: shiftright(packed, 32)
        )
        repeats = _items_with_duplicate_keys(
            transform(candidates, decode_candidate), lambda ngram: ngram["text"]
        )
        has_duplicate_hashes = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicate_hashes, let(sort_array(repeats["start"]), count_covered_words)
        )

    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)
    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    n_repeated = when(size(tokens) > REPEAT_WINDOW, let(hashes, count_repeated_words))
    return coalesce(n_repeated, lit(0)).cast("bigint")


def _count_consecutive_repeats(tokens: Column) -> Column:
    """Count the words that equal the preceding word."""
    return _array_size(F.filter(tokens, lambda word, i: word == get(tokens, i - 1)))


def abusive(blocklist: Collection[str]) -> Formula:
    """Build a rule that rejects text with two or more blocklist hits and over one per 200 words."""

    def is_abusive(doc_terms: Column, n_words: Column) -> Column:
        n_hits = _array_size(F.filter(doc_terms, lambda term: term.isin(*blocklist)))
        return 200 * n_hits > greatest(n_words, lit(200))

    return Formula(("terms", "n_words"), is_abusive)


MEASURES = {
    "words": Formula(("text",), words),
    "terms": Formula(("text",), terms),
    "lines": Formula(("text",), _non_blank_lines),
    "n_words": Formula(("words",), _array_size),
    "n_lines": Formula(("lines",), _array_size),
    "word_chars": Formula(
        ("words",), lambda tokens: length(concat_ws("", tokens)).cast("bigint")
    ),
    "n_dup_lines": Formula(
        ("lines",),
        lambda lines: _array_size(lines) - _array_size(array_distinct(lines)),
    ),
    "n_repeat_words": Formula(("words",), _words_in_repeated_windows),
    "n_stutters": Formula(("words",), _count_consecutive_repeats),
    "n_symbols": _regex_count_formula(r"[#*$%&|<>]"),
    "n_capitals": _regex_count_formula(r"\p{Lu}"),
    "n_non_letters": _regex_count_formula(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
}

# Each rule evaluates to true for the documents it rejects.
RULES = {
    "too_short": Formula(("n_words",), lambda n: n < 10),
    "repetitive": Formula(
        ("n_repeat_words", "n_words"), lambda count, total: 100 * count > 20 * total
    ),
    "stuttering": Formula(
        ("n_stutters", "n_words"), lambda count, total: 100 * count > 40 * total
    ),
    "symbols": Formula(
        ("n_symbols", "n_words"), lambda count, total: 100 * count > 10 * total
    ),
    "duplicate_lines": Formula(
        ("n_dup_lines", "n_lines"), lambda count, total: 100 * count > 40 * total
    ),
    "shouting": Formula(
        ("n_capitals", "text"), lambda count, text: 3 * count > length(text)
    ),
    "few_letters": Formula(
        ("n_non_letters", "word_chars"), lambda count, total: 2 * count > total
    ),
    "odd_word_length": Formula(
        ("word_chars", "n_words"), lambda chars, n: ~chars.between(2 * n, 15 * n)
    ),
    "abusive": abusive(INSULTS),
}


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to every document.

    A sample of at most ``sample_rows`` documents is used only to order the rules. It never
    affects ``kept``, but can affect ``rejected_by``, which names the first rule that failed.
    Documents are not shuffled, and no Python code runs on the executors.

    Null text is treated as empty and rejected as too short. Long text is not truncated. Only
    ``text`` is read, so null IDs and duplicate rows pass through. Empty input produces an empty
    result, and input columns with the same name as an output column are overwritten.
    """
    rule_order = [
        estimate.rule for estimate in plan_rule_order(docs, rules, report, sample_rows)
    ]

    def find_first_failure(
        rule_names: Sequence[str], measures: MeasureColumns
    ) -> Column:
        if not rule_names:
            return lit(None).cast("string")
        rule = rules[rule_names[0]]
        return _bind_measures(
            rule.needs,
            measures,
            lambda bound: when(rule.of(bound), rule_names[0]).otherwise(
                find_first_failure(rule_names[1:], bound)
            ),
        )

    def build_result(measures: MeasureColumns) -> Column:
        report_cols = [measures[name].alias(name) for name in report]
        return struct(
            *report_cols, find_first_failure(rule_order, measures).alias("rejected_by")
        )

    # Wrap the result in a generator so it is evaluated once, regardless of downstream filters.
    result_expr = inline(
        array(_bind_measures(report, {"text": text_or_empty()}, build_result))
    )
    result_cols = {name: col(name) for name in (*report, "rejected_by")}
    evaluated = alias_passthrough_columns(docs).select("*", result_expr)
    return restore_columns_with_results(
        docs, evaluated, **result_cols, kept=col("rejected_by").isNull()
    )


def plan_rule_order(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on a uniform sample and return their estimates in execution order.

    Measures in ``report`` are always computed, so they are excluded from each rule's cost.
    """
    texts = alias_passthrough_columns(docs).select(text_or_empty().alias("text"))
    sampled_texts = texts.sample(
        min(sample_rows / max(texts.count(), 1), 1.0), seed=0
    ).limit(sample_rows)

    def to_struct(measures: MeasureColumns) -> Column:
        return struct(*(value.alias(name) for name, value in measures.items()))

    with ScratchTables() as scratch:
        measures_struct = _bind_measures(report, {"text": col("text")}, to_struct)
        sample = scratch.save(sampled_texts.select(inline(array(measures_struct))))
        precomputed = {name: col(name) for name in sample.columns}
        predicates = {
            name: _bind_measures(rule.needs, precomputed, rule.of)
            for name, rule in rules.items()
        }
        failed_rules = array_compact(
            array(*(when(predicate, name) for name, predicate in predicates.items()))
        )
        outcome_counts = Counter(
            frozenset(names) for (names,) in sample.select(failed_rules).collect()
        )
        baseline = _time_expression(sample, octet_length("text"))
        runtimes = {
            name: _time_expression(sample, predicate) - baseline
            for name, predicate in predicates.items()
        }
    return order_rules(runtimes, outcome_counts)


def order_rules(
    runtimes: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Greedily order rules by how many of the remaining documents they reject per second.

    ``outcome_counts`` maps each set of failed rules to its number of sampled documents, so a rule
    gets no credit for documents already rejected by an earlier one. Ties go to the cheaper rule.
    """
    costs = {
        name: max(seconds, _MIN_COST_SECONDS) for name, seconds in runtimes.items()
    }
    plan = []
    while costs:
        rejections = {
            name: sum(n for failed, n in outcome_counts.items() if name in failed)
            for name in costs
        }
        best_rule = min(
            costs, key=lambda name: (-rejections[name] / costs[name], costs[name], name)
        )
        selectivity = rejections[best_rule] / max(sum(outcome_counts.values()), 1)
        plan.append(RuleEstimate(best_rule, costs.pop(best_rule), selectivity))
        outcome_counts = {
            failed: n for failed, n in outcome_counts.items() if best_rule not in failed
        }
    return plan


def _bind_measures(
    names: Sequence[str],
    measures: MeasureColumns,
    body: Callable[[MeasureColumns], Column],
) -> Column:
    """Call ``body`` with ``measures`` extended to include ``names``, computing each at most once."""
    missing = next((name for name in names if name not in measures), None)
    if missing is None:
        return body(measures)
    formula = MEASURES[missing]

    def bind(bound: MeasureColumns) -> Column:
        return let(
            formula.of(bound),
            lambda value: _bind_measures(names, {**bound, missing: value}, body),
        )

    return _bind_measures(formula.needs, measures, bind)


def _time_expression(sample: DataFrame, expr: Column) -> float:
    df = sample.select(expr.alias("value"))
    start_time = time.perf_counter()
    df.write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
