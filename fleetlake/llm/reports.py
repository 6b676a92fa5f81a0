"""Reports that run each corpus operator on a full export and return key metrics and checksums."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fleetlake.llm.blocklist import INSULTS, learn_blocklist
from fleetlake.llm.decontamination import flag_contamination
from fleetlake.llm.documents import text_or_empty
from fleetlake.llm.html_extraction import extract_main_text
from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.packing import pack
from fleetlake.llm.quality import RULES, Formula, abusive, apply_rules
from fleetlake.llm.secret_scan import BASE_DETECTORS, scan_secrets
from fleetlake.llm.sharding import assign_shards, record_size
from fleetlake.llm.simhash import find_near_duplicate_groups
from fleetlake.llm.substring_dedup import remove_repeated_words
from fleetlake.llm.suffix_dedup import remove_repeated_bytes
from fleetlake.llm.tokens import tokenize_documents
from fleetlake.storage.files import HadoopFileSystem

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the export in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_documents(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_rules(spark: SparkSession, data_dir: str) -> dict[str, Formula]:
    """Return the default rules, adding learned blocklist terms if the export has ``labels``."""
    if "labels.parquet" not in HadoopFileSystem(spark).names(data_dir):
        return RULES
    learned_terms = learn_blocklist(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return RULES | {"abusive": abusive([*INSULTS, *learned_terms])}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, ``base_failed`` (too short or repetitive) and ``kept``."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measures = {name: col(name) for name in count_cols}
    base_failed = RULES["too_short"].of(measures) | RULES["repetitive"].of(measures)
    evaluated = apply_rules(
        read_corpus(spark, data_dir), quality_rules(spark, data_dir), count_cols
    )
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus and report the text and removal counts."""
    deduplicated = remove_repeated_lines(read_corpus(spark, data_dir))
    n_runs = size("removed").cast("bigint").alias("n_runs")
    return deduplicated.select("doc_id", "n_lines", "n_removed", n_runs, "text")


def byte_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts and output hashes after deduplicating 200-byte spans."""
    return remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_plan_report(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Report each document's shard and slot, with a checksum for verifying the written shards.

    ``law`` is the sharding strategy: shards are balanced by byte size. Adding a shard would move
    every boundary, so ``grown_shard`` is not known in advance and is always null.
    """
    crc = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sizes = read_corpus(spark, data_dir).select(
        "doc_id", record_size().alias("size"), crc
    )
    return assign_shards(sizes, n_shards, size_column="size").select(
        *sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def word_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts and output hashes after deduplicating 35-word spans."""
    return remove_repeated_words(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with counts of overlapping items and words."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    flagged = flag_contamination(read_corpus(spark, data_dir), benchmark)
    n_items = size("item_ids").cast("bigint").alias("n_items")
    return flagged.select("doc_id", "contaminated", n_items, "n_overlap_words")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by base kind and verdict.

    Each document is treated as a repository, and its source as the owner.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_DETECTORS),
        sha2(format_spans(filter_secrets("kind", *BASE_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    pieces = build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest ID in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(read_corpus(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )
