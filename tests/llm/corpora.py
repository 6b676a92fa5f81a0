"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key spans n_rows salt part weight lane host aside_0 a.b".split()
)


def make_base_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given columns, or ``(doc_id, text)`` by default."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with ``make_base_df`` and add columns that collide with internal names."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return make_base_df(spark, rows, **columns).select("*", *extra_columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that passthrough columns are unchanged."""
    table = df.toArrow()
    if set(CONFLICTING_COLUMNS) <= set(table.column_names):
        assert {
            value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
        } <= {"extra"}
    return sort_rows(zip(*(table[name].to_pylist() for name in columns), strict=True))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def read_exported_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ré", "su", "ßo", "ta", "ven", "wo", "zi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_documents(long_words: int = 30_000) -> list[tuple]:
    """Generate documents with overlaps, nulls, blanks, ties, duplicates and one very long text."""
    rng = random.Random(5)
    passages = [
        "\n".join(generate_text(rng, rng.randint(1, 25)) for _ in range(6))
        for _ in range(6)
    ]

    def generate_mixed_text() -> str:
        parts = [
            rng.choice([generate_text(rng, 30), rng.choice(passages)]) for _ in range(3)
        ]
        return rng.choice(" \n").join(
            part[rng.choice([0, 0, 7, 90]) :] for part in parts
        )

    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, long_words)
    return [
        *((doc_id, generate_mixed_text()) for doc_id in range(-3, 30)),
        (30, None),
        (31, ""),
        (32, " \t\r\n\x0b\x0c"),
        (33, "One"),
        (34, duplicate_text),
        (34, duplicate_text),
        (34, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, passages[0]),
        (None, None),
        (35, "a" * 450),
        (36, "ha ho " * 90),
        (37, "x y   😀 İ\x00 " + passages[1].replace(" ", " \t ")),
        (38, long_text),
        (2**40, long_text[len(long_text) // 3 : len(long_text) // 2]),
    ]
