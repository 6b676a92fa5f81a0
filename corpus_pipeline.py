"""From raw documents to packed training sequences, in five stages of ``fleetlake.llm``.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
Run this file with an export directory and a new output directory to write the sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetlake.llm.decontamination import flag_contamination
from fleetlake.llm.documents import (
    WORD_PATTERN,
    alias_passthrough_columns,
    restore_columns_with_results,
)
from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.packing import assemble_sequences, pack
from fleetlake.llm.quality import apply_rules
from fleetlake.llm.reports import (
    SEQUENCE_TOKENS,
    quality_rules,
    read_corpus,
    build_training_pieces,
)
from fleetlake.llm.scratch import save
from fleetlake.llm.simhash import drop_near_duplicates
from fleetlake.session import build_session
from fleetlake.storage.scratch import drop_materialized


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    evaluated_df = apply_rules(
        alias_passthrough_columns(docs), quality_rules(spark, sf_dir)
    )
    return restore_columns_with_results(docs, evaluated_df.filter("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left with no words.

    ``n_chars`` is recomputed from the new text. Null and empty texts pass through unchanged.
    """
    is_unchanged = col("n_removed") == 0
    deduped_df = remove_repeated_lines(alias_passthrough_columns(docs)).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    return restore_columns_with_results(
        docs, deduped_df, n_chars=length("text").cast("bigint")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        alias_passthrough_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return restore_columns_with_results(docs, flagged_df.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and its position in the packed output.

    A null text produces only the end-of-text token.
    """
    return pack(build_training_pieces(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the export's documents, materializing to Parquet between stages.

    See each operator for how it handles null and duplicate ids, duplicate rows, long texts and
    empty input. Extra columns of any name pass through the first four stages unchanged.
    """
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_corpus(spark, sf_dir)
    previous_outputs = []
    for _, stage in cleaning_stages:
        docs = save(stage(spark, docs, sf_dir))
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Write training sequences for the export given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
