"""Detect credentials and classify them as live or examples by how widely each value is shared.

A key from a tutorial appears under many unrelated owners. A leaked key appears under a single
owner, regardless of how many of their repositories contain it.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.llm.batches import map_values
from fleetlake.llm.documents import valid_utf8_text, doc_key, alias_passthrough_columns
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.skew import n_rows, salted_join


@dataclass(frozen=True)
class Detector:
    """A regex whose only capture group is the secret, and the secret's minimum length."""

    pattern: re.Pattern
    min_length: int


def _compile_detector(pattern: str, min_length: int) -> Detector:
    return Detector(re.compile(pattern, re.ASCII), min_length)


# Always reported. The span covers the full match, including the key name in an assignment.
BASE_DETECTORS = {
    "assign": _compile_detector(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": _compile_detector(r"(AKIA[A-Z0-9]+)", 16),
    "hex": _compile_detector(r"([0-9a-f]{32,})", 32),
}

# These are prone to false positives, so their matches are reported only if classified as live.
EXTENDED_DETECTORS = {
    "vendor": _compile_detector(
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza)[\w-]+)", 20
    ),
    "url": _compile_detector(r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    "random": _compile_detector(r"(?<![\w+/.-])([\w+/-]{24,}={0,2})", 24),
}

SECRET_KINDS = (*BASE_DETECTORS, *EXTENDED_DETECTORS)
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10

_MIN_BITS_PER_CHARACTER = 2.5
_MIN_DIGIT_RUNS = 3
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|(.)\1{5}"
)
_CANDIDATES_TYPE = (
    "array<struct<start: int, rank: int, end: int, value_start: int, value: binary,"
    " looks_live: boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repos: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``secrets``, sorted by start and kind.

    Each secret has a ``kind`` and ``start`` and ``end`` offsets in code points. Its value begins
    at ``value_start``, which follows the key name in an assignment. ``n_repositories`` and
    ``n_owners`` are corpus-wide distinct counts for that value. The ``verdict`` is:

    - ``example`` if it has at least ``min_example_owners`` owners, or at least two owners and
      ``min_example_repos`` repositories;
    - ``placeholder`` if it is not an example but has low entropy or matches a placeholder pattern;
    - ``live`` otherwise.

    Secret values are hashed before they leave the task, and no text is shuffled.

    Null and empty texts have no secrets, and long texts are scanned in full. Null owners or
    repositories count as a single unknown value. Rows with null or duplicate IDs and duplicate
    rows each produce an output row without inflating the counts. Empty input produces an empty
    result, and other columns are ignored.
    """
    scanned = save(
        alias_passthrough_columns(
            docs, ("doc_id", "text", repository_col, owner_col)
        ).select(
            "doc_id",
            doc_key(),
            xxhash64(owner_col).alias("owner"),
            xxhash64(repository_col).alias("repository"),
            map_values(find_candidates, _CANDIDATES_TYPE, valid_utf8_text()).alias(
                "candidates"
            ),
        )
    )
    candidates = scanned.select("doc_key", "owner", "repository", inline("candidates"))
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (n_repos >= min_example_repos)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    span_cols = ("start", "rank", "end", "value_start")
    secret = struct(*span_cols, n_repos, n_owners, verdict.alias("verdict"))

    with ScratchTables() as scratch:
        with_counts = salted_join(
            candidates,
            scratch.save(_count_repos_and_owners(candidates)),
            ["value"],
            ["doc_key", "start"],
        )
        secrets_by_doc = save(
            with_counts.filter(
                (col("rank") < len(BASE_DETECTORS)) | (verdict == "live")
            )
            .groupBy("doc_key")
            .agg(
                transform(sort_array(collect_set(secret)), _with_kind).alias("secrets")
            )
        )
    joined = scanned.join(secrets_by_doc, "doc_key", "left")
    return joined.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def find_candidates(text: str) -> list[tuple]:
    """Return ``(start, detector rank, end, value_start, hash, looks_live)`` per candidate secret.

    Base matches of different kinds may overlap. An extended match is skipped if its value
    overlaps that of an existing candidate.
    """
    candidates = []
    matched_mask = bytearray(len(text))
    for rank, (kind, detector) in enumerate(
        (BASE_DETECTORS | EXTENDED_DETECTORS).items()
    ):
        for match in detector.pattern.finditer(text):
            value, (value_start, end) = match[1], match.span(1)
            if len(value) < detector.min_length:
                continue
            if kind in EXTENDED_DETECTORS and any(matched_mask[value_start:end]):
                continue
            if kind == "random" and not _has_interleaved_digits(value):
                continue
            matched_mask[value_start:end] = b"\1" * len(value)
            value_hash = hashlib.sha256(value.encode()).digest()
            span_start = match.start() if kind in BASE_DETECTORS else value_start
            candidates.append(
                (
                    span_start,
                    rank,
                    end,
                    value_start,
                    value_hash,
                    _is_likely_real_secret(value),
                )
            )
    return candidates


def _count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, with partial aggregation at every stage."""
    occurrences = F.sum("n_rows").alias("n_rows")
    return (
        candidates.groupBy("value", "owner", "repository")
        .agg(n_rows())
        .groupBy("value", "owner")
        .agg(F.count("*").alias("held"), occurrences)
        .groupBy("value")
        .agg(
            F.sum("held").alias("n_repositories"),
            F.count("*").alias("n_owners"),
            occurrences,
        )
    )


def _with_kind(secret: Column) -> Column:
    return secret.withField("kind", lit(list(SECRET_KINDS))[secret["rank"]]).dropFields(
        "rank"
    )


def _has_interleaved_digits(value: str) -> bool:
    """Check for interleaved letters and digits, typical of generated keys but not words or dates."""
    return len(re.findall(r"[A-Za-z][0-9]", value)) >= _MIN_DIGIT_RUNS


def _is_likely_real_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)
