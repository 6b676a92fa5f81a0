"""Tokenization of documents into chunks of token ids that fit in a training sequence.

Token ids are stored as little-endian unsigned 32-bit integers, the format that trainers read.
"""

import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    inline,
    least,
    lit,
    sequence,
    substring,
    transform,
)
from tokenizers import Tokenizer

from fleetlake.llm.documents import valid_utf8_text, let, alias_passthrough_columns

MAX_CACHED_WORDS = 2**20

_ID_BYTES = 4
_TEXTS_PER_CALL = 128
_WORDS_PER_CALL = 256
_SEPARATOR = " \x01 "
_SPACING_PROBE = " It's  one\tword,\n\nthen 22 more. "


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return ``(doc_id, piece, start, length, ids)``.

    Only documents with more than ``max_length`` tokens are split, into full chunks and a remainder.
    The tokenizer is broadcast, so its file is needed only on the driver. ``by_word`` is several
    times faster, but only works with tokenizers that split on whitespace and discard it.

    A null or empty text encodes to just ``eos_id``. Rows with null or duplicate ids and duplicate
    rows are encoded independently. Empty input returns an empty result, and other columns are
    ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_SPACING_PROBE])
    if by_word and encode_words(tokenizer, probe, {}) != encode(tokenizer, probe):
        raise ValueError(f"white space matters to the tokenizer in {tokenizer_path}")
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer, cache = broadcast_state.value
        return (
            encode_words(worker_tokenizer, texts, cache)
            if by_word
            else encode(worker_tokenizer, texts)
        )

    def split_into_chunks(ids: Column) -> Column:
        n_ids = (F.length(ids) / _ID_BYTES).cast("bigint")

        def build_chunk(start: Column, index: Column) -> Column:
            length = least(n_ids - start, lit(max_length)).alias("length")
            chunk = substring(ids, start * _ID_BYTES + 1, max_length * _ID_BYTES).alias(
                "ids"
            )
            return F.struct(index.alias("piece"), start.alias("start"), length, chunk)

        return transform(sequence(lit(0), n_ids - 1, lit(max_length)), build_chunk)

    encoded = alias_passthrough_columns(docs).select(
        "doc_id", encode_texts(valid_utf8_text()).alias("encoded")
    )
    ids_with_eos = concat("encoded", lit(struct.pack("<I", eos_id)))
    return encoded.select("doc_id", inline(let(ids_with_eos, split_into_chunks)))


def encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode each full text as packed token ids, without adding special tokens."""
    packed = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            packed.append(struct.pack(f"<{len(encoding)}I", *encoding.ids))
    return pa.array(packed, pa.binary())


def encode_words(
    tokenizer: Tokenizer,
    texts: pa.Array,
    cache: dict[str, pa.Array],
    max_cache_size: int = MAX_CACHED_WORDS,
) -> pa.Array:
    """Encode each text word by word, tokenizing only the words missing from ``cache``.

    Once the cache exceeds ``max_cache_size`` words, the newer half is evicted, because frequent
    words tend to be seen early.
    """
    cached_words = cache.get("words", pa.array([], texts.type))
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    # Probing the batch's small hash table with the cache is faster than building one for the cache.
    positions = pc.index_in(cached_words, dict_encoded.dictionary)
    hits = positions.drop_null().to_numpy()
    misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
    new_words = dict_encoded.dictionary.take(misses)
    new_ids = _encode_word_batch(tokenizer, new_words)
    cached_ids = cache.get("ids", new_ids[:0])
    n_retained = (
        len(cached_words)
        if len(cached_words) <= max_cache_size
        else max_cache_size // 2
    )
    cache["words"] = pa.concat_arrays([cached_words[:n_retained], new_words])
    cache["ids"] = pa.concat_arrays([cached_ids[:n_retained], new_ids])

    ids = pa.concat_arrays([cached_ids.filter(positions.is_valid()), new_ids])
    ids_per_word = ids.take(np.argsort(np.concatenate([hits, misses]))).take(
        dict_encoded.indices
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
    )


def _encode_word_batch(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode single words as ``encode`` would, passing each batch as one separator-delimited text."""
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    parts = [pa.array([], pa.binary())]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        text = _SEPARATOR.join([*batch.to_pylist(), ""])
        ids = np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
        ends = np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        if len(ends) != len(batch):
            parts.append(encode(tokenizer, batch))
            continue
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32) * _ID_BYTES
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
        parts.append(pa.Array.from_buffers(pa.binary(), len(batch), buffers))
    return pa.concat_arrays(parts)
