import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.packing import BestFitPacker, assemble_sequences, pack
from fleetlake.llm.reports import TOKENIZER_FILE, packed_pieces
from fleetlake.llm.tokens import encode, encode_words, tokenize_documents
from tests.llm.corpora import (
    generate_edge_case_documents,
    read_exported_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
)


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_pieces(docs, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def get_sequence_lengths(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(length <= capacity for length in sequence_lengths.values())
    return sequence_lengths


@pytest.mark.parametrize("open_bins", [1, 2, 5, 100])
def test_bitset_best_fit_matches_linear_search(open_bins):
    rng = random.Random(open_bins)
    packer = BestFitPacker(50, open_bins)
    free_space = {}
    for length in (rng.randint(1, 50) for _ in range(2000)):
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=50
        )
        bin_id, offset = packer.place(length)
        assert offset == 50 - best_fit
        if best_fit < 50:
            del free_space[
                next(key for key, space in free_space.items() if space == best_fit)
            ]
        elif len(free_space) == open_bins and length < 50:
            del free_space[min(free_space, key=free_space.get)]
        if best_fit > length:
            free_space[bin_id, offset] = best_fit - length


def test_word_cache_eviction_preserves_token_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    cache = {}
    special_char_docs = [
        (0, "a \x01 b\x01"),
        (0, "ΟΔΟΣ ́e a<|endoftext|>b it 's\x1cx\x85y"),
    ]
    for _, text in generate_edge_case_documents(1000) + special_char_docs:
        texts = pa.array(["sliced off", text or "", "and more"])[1:]
        assert encode_words(tokenizer, texts, cache, 20) == encode(tokenizer, texts)


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space matters"):
        tokenize_documents(
            make_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            64,
            1,
            by_word=True,
        )


@pytest.mark.parametrize(
    ("docs", "name"),
    [
        (generate_edge_case_documents(), TOKENIZER_FILE),
        (generate_edge_case_documents(), "byte_bpe_50k.json"),
        ([], TOKENIZER_FILE),
    ],
)
def test_pieces_round_trip_through_packed_sequences(spark, as_if_large, docs, name):
    tokenizer_path = get_tokenizer_path(name)
    pieces_df = tokenize_documents(
        make_df(spark, docs), tokenizer_path, 256, 1, by_word=name == TOKENIZER_FILE
    )
    packed_df = pack(pieces_df, 256, open_bins=3, pieces_per_lane=100)
    get_sequence_lengths(packed_df, 256)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "doc_id", "piece", "start", "length"
    )
    unpacked = [
        (*row, sequences[sequence_id][4 * offset : 4 * (offset + row[-1])])
        for sequence_id, offset, *row in placements
    ]
    assert sort_rows(unpacked) == sort_rows(
        compute_expected_pieces(docs, tokenizer_path, 256)
    )


def test_pack_preserves_extra_columns_and_drops_empty_pieces(spark):
    rows = [(1, 0, 6), (None, None, 4), (2, 0, None), (3, 0, 0)]
    pieces_df = make_df(
        spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int64()
    )
    assert collect_sorted_rows(
        pack(pieces_df, 10), "doc_id", "sequence_id", "offset"
    ) == [(1, 0, 0), (None, 0, 6)]


def test_export_sequence_count_is_within_one_percent_of_lower_bound(
    spark, medium_export
):
    packed_df = packed_pieces(spark, medium_export)
    expected = compute_expected_pieces(
        read_exported_rows(medium_export), get_tokenizer_path(), 4096
    )
    checksums = sort_rows((*row[:-1], zlib.crc32(row[-1])) for row in expected)
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == checksums
    sequence_lengths = get_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 4096)
