"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
benchmark and corpus are joined on seed, and each hit is verified by comparing its context words.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from fleetlake.llm.anchors import hash_words
from fleetlake.llm.batches import flat_map
from fleetlake.llm.documents import (
    valid_utf8_text,
    keyed,
    let,
    alias_passthrough_columns,
    restore_columns_with_results,
)
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.skew import n_rows, salted_join
from fleetlake.llm.spans import total_span_length, span, union_of_spans, with_spans

MAX_FILTER_BYTES = 2**25

_FILTER_BYTES_PER_SEED = 64
_PROBE_SHIFTS = (4, 34)
_NO_WORD = 0
_CONTEXT = ["seed", "context"]
_SEED_COLUMNS = "seed bigint, at int, n_words int, around array<bigint>"

_WIDE_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks guaranteed to match any ``window`` words with up to ``max_changes`` substitutions.

    Raises ``ValueError`` if all of the masks could miss such an overlap.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    max_changes: int = 2

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError(
                "a mask consists of 0s and 1s, and starts and ends with a 1"
            )
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.max_changes):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(f"no mask survives changes to the words {changed}")

    @cached_property
    def shortest(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @cached_property
    def lead(self) -> int:
        """Maximum number of words that can precede a matching seed within a window."""
        return self.window - self.shortest

    @cached_property
    def _weights(self) -> dict[str, np.ndarray]:
        return {
            mask: (
                hash_words([f"{mask}:{pos}".encode() for pos in range(len(mask))])
                | np.uint64(1)
            )
            * np.array(list(mask), np.uint64)
            for mask in (
                *self.masks,
                *("1" * length for length in range(1, self.shortest)),
            )
        }

    def of(
        self,
        text: str,
        select_positions: Callable[[np.ndarray], np.ndarray],
        short_lengths: Iterable[int] = (),
    ) -> Iterator[tuple]:
        """Yield batches of the seeds chosen by ``select_positions``, with their context words.

        A text shorter than every mask is hashed as one contiguous seed. ``short_lengths`` lists
        the word counts of such short texts to search for within ``text``.
        """
        tokens = hash_words(tokenize_normalized(text))
        contiguous_masks = [
            "1" * length
            for length in {*short_lengths, len(tokens)}
            if 0 < length < self.shortest
        ]
        for mask in (*self.masks, *contiguous_masks):
            weights = self._weights[mask]
            if len(tokens) < len(weights):
                continue
            seeds = np.correlate(tokens, weights).view(np.int64)
            if len(positions := select_positions(seeds)):
                padded = np.pad(tokens.view(np.int64), (self.lead, self.window))
                contexts = [
                    padded[pos : pos + self.lead + self.window] for pos in positions
                ]
                yield seeds[positions], positions, np.full(
                    len(positions), len(tokens)
                ), contexts


SEEDS = SpacedSeeds()


def tokenize_normalized(text: str) -> list[bytes]:
    """Split text into alphanumeric tokens after NFKC normalization and case folding."""
    if not text.isascii():
        text = _WIDE_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    return text.casefold().encode().translate(_PUNCTUATION_TO_SPACE).split()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SEEDS
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``n_overlap_words`` and ``overlaps`` columns.

    An overlap is a span of at most 13 words (see ``tokenize_normalized``), 11 of which match a
    ``benchmark`` item position by position; ``seeds`` configures both numbers. Items of up to 10
    words must match in full, and flag every document containing them, however common the words.

    A size-capped Bloom filter drops nearly all seeds of uncontaminated text before the join. A
    very large benchmark raises its false positive rate, but there are no false negatives.

    Null or empty texts and items never match, and long ones are not truncated. Duplicate rows and
    rows with null or duplicate ids are each evaluated on their own text. An item with a null
    ``item_id`` still flags documents but is omitted from ``item_ids``. An empty corpus returns an
    empty result, and an empty benchmark flags nothing. Result columns overwrite input columns of
    the same name.
    """
    spark = docs.sparkSession
    keyed_docs = keyed(docs)
    text_col = valid_utf8_text().alias("text")
    items = alias_passthrough_columns(benchmark, ("item_id", "text")).select(
        "item_id", text_col
    )
    texts = keyed_docs.select("doc_key", text_col)

    def generate_all_seeds(text: str) -> Iterator[tuple]:
        return seeds.of(text, lambda hashes: np.arange(len(hashes)))

    def generate_candidate_seeds(text: str) -> Iterator[tuple]:
        return seeds.of(
            text, lambda hashes: _probe_bloom_filter(bloom.value, hashes), short_lengths
        )

    with ScratchTables() as scratch:
        benchmark_seeds = scratch.save(
            flat_map(items, ["text"], generate_all_seeds, _SEED_COLUMNS)
        )
        lengths = (
            benchmark_seeds.select("n_words")
            .filter(col("n_words") < seeds.shortest)
            .distinct()
        )
        short_lengths = [length for (length,) in lengths.collect()]
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(benchmark_seeds))
        candidates = flat_map(
            texts, ["text"], generate_candidate_seeds, _SEED_COLUMNS
        ).drop("n_words")
        hits = scratch.save(candidates.withColumn("context", xxhash64("around")))
        bloom.unpersist()
        verified_hits = scratch.save(
            _verify_hits(hits, benchmark_seeds, seeds, scratch)
        )
        context_start = col("at") - seeds.lead
        doc_overlaps = save(
            salted_join(hits, verified_hits, _CONTEXT, ["doc_key", "at"])
            .select("doc_key", "at", "item_ids", inline("spans"))
            .withColumns(
                {
                    "start": context_start + col("start"),
                    "end": context_start + col("end"),
                }
            )
            .withColumn("item_id", explode_outer("item_ids"))
            .groupBy("doc_key")
            .agg(*_overlap_aggregates())
        )

    spans = col("spans")
    return restore_columns_with_results(
        docs,
        with_spans(keyed_docs, doc_overlaps),
        contaminated=size(spans) > 0,
        item_ids=coalesce(sort_array("item_ids"), array()),
        n_overlap_words=total_span_length(spans),
        overlaps=spans,
    )


def _verify_hits(
    hits: DataFrame,
    benchmark_seeds: DataFrame,
    seeds: SpacedSeeds,
    scratch: ScratchTables,
) -> DataFrame:
    """Deduplicate hits and compute the matching ``spans`` and ``item_ids`` once for each."""
    contexts = scratch.save(
        hits.groupBy(*_CONTEXT, "around").agg(count("*").alias("copies"))
    )
    candidate_pairs = salted_join(
        contexts,
        benchmark_seeds.select(
            "seed", "item_id", "n_words", col("around").alias("item_around")
        ),
        ["seed"],
        ["context"],
        counts=contexts.groupBy("seed").agg(n_rows()),
    )
    return (
        candidate_pairs.select(
            *_CONTEXT, "copies", "item_id", inline(_overlap_spans(seeds))
        )
        .groupBy(*_CONTEXT, col("copies").alias("n_rows"))
        .agg(*_overlap_aggregates())
    )


def _overlap_aggregates() -> list[Column]:
    return [union_of_spans().alias("spans"), collect_set("item_id").alias("item_ids")]


def _overlap_spans(seeds: SpacedSeeds) -> Column:
    """Return the spans of a hit's context in which enough words match the benchmark item."""
    doc_context = col("around")
    item_context = col("item_around")
    matching_positions = F.filter(
        sequence(lit(0), size(doc_context) - 1),
        lambda pos: (doc_context[pos] == item_context[pos])
        & (doc_context[pos] != _NO_WORD),
    )
    min_matches = least("n_words", lit(seeds.window - seeds.max_changes))

    def build_spans(positions: Column) -> Column:
        def build_span_from(first: Column, index: Column) -> Column:
            last = get(positions, index + min_matches - 1)
            return when(last - first < seeds.window, span(first, last + 1))

        return array_compact(transform(positions, build_span_from))

    return let(matching_positions, build_spans)


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a two-probe Bloom filter of the seeds as bytes, collecting one row per 64 bits."""
    n_bytes = min(
        2 ** (_FILTER_BYTES_PER_SEED * (benchmark_seeds.count() + 1)).bit_length(),
        MAX_FILTER_BYTES,
    )
    probes = [
        shiftright("seed", shift).bitwiseAND(8 * n_bytes - 1) for shift in _PROBE_SHIFTS
    ]
    bitmasks = (
        benchmark_seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bytes // 8, "<i8")
    bits[bitmasks["index"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bits.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    positions = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = (seeds[positions] >> shift) & (8 * len(bloom) - 1)
        positions = positions[(bloom[bits >> 3] >> (bits & 7)) & 1 == 1]
    return positions
