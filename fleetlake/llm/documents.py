"""Shared helpers for corpus operators: tokenization, digests and document keys."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOCUMENT_COLUMNS = ("doc_id", "text")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty())


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, exactly as ``bytes.split`` does."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256; collisions are negligible at any corpus size."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a plain column into a lambda, re-evaluating it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def alias_passthrough_columns(
    docs: DataFrame, used_columns: Collection[str] = _DOCUMENT_COLUMNS
) -> DataFrame:
    """Alias all columns except ``used_columns`` to avoid collisions with intermediate columns."""
    return docs.toDF(*_internal_column_names(docs, used_columns))


def doc_key() -> Column:
    """Return a key shared only by rows with the same ``doc_id`` (null-safe) and ``text``."""
    return digest(concat_ws(":", col("doc_id"), xxhash64("text"))).alias("doc_key")


def keyed(docs: DataFrame) -> DataFrame:
    """Alias the passthrough columns of ``docs`` and add a ``doc_key`` column."""
    return alias_passthrough_columns(docs).select("*", doc_key())


def restore_columns_with_results(
    docs: DataFrame,
    rows: DataFrame,
    used_columns: Collection[str] = _DOCUMENT_COLUMNS,
    /,
    **results: Column,
) -> DataFrame:
    """Select the columns of ``docs`` from ``rows`` under their original names and add ``results``.

    A result column overwrites an input column of the same name.
    """
    pending = dict(results)
    columns = []
    for name, internal_name in zip(
        docs.columns, _internal_column_names(docs, used_columns), strict=True
    ):
        if name.lower() not in results:
            columns.append((name, col(internal_name)))
        elif name in pending:
            columns.append((name, pending.pop(name)))
    names, values = zip(*columns, *pending.items(), strict=True)
    return rows.select(*values).toDF(*names)


def _internal_column_names(docs: DataFrame, used_columns: Collection[str]) -> list[str]:
    return [
        name if name in used_columns else f"aside_{i}"
        for i, name in enumerate(docs.columns)
    ]
