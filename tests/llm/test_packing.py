import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketry.llm import queries
from docketry.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_ids,
    place_pieces,
    plan_packing,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    read_stored_rows,
    table,
    tokenizer_path,
    with_conflicting_columns,
)


def reference_pack(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack the pieces one at a time and return the sorted token counts of the sequences."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if fills[-1] + length <= capacity), None
        ):
            large_lengths.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_fills := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidate_fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_sequence_fills(placements) -> list[int]:
    """Assert (sequence, offset, length) rows are contiguous and return sorted sequence lengths."""
    fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def expected_pieces(rows, capacity: int) -> Counter:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces[
                doc_id, piece_index, start, len(piece_tokens), pack_ids(piece_tokens)
            ] += 1
    return pieces


@settings(max_examples=400, deadline=None)
@given(histogram=st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_reference_packing(histogram):
    placements, ranks = [], defaultdict(list)
    for entry in plan_packing(histogram, 30):
        for index in range(entry.pieces):
            sequence, slot = divmod(index, entry.per_sequence)
            offset = entry.offset + slot * entry.length
            placements.append((entry.first_sequence + sequence, offset, entry.length))
            ranks[entry.length].append(entry.first_rank + index)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert validate_sequence_fills(placements) == reference_pack(
        list(Counter(histogram).elements()), 30
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(plan_packing({n: rng.randrange(1, 10**9) for n in range(1, 2049)}, 2048))
        < 20_000
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "piece tokens length start"
    )
    pieces = with_conflicting_columns(
        split_into_pieces(docs, tokenizer_path(), 512), "offset number row pieces"
    )
    placements_df = place_pieces(pieces, 512)
    expected = expected_pieces(EDGE_CASE_ROWS, 512)
    assert (
        collect_multiset(
            placements_df.select("doc_id", "piece", "start", "length", "tokens")
        )
        == expected
    )
    assert (
        max(
            validate_sequence_fills(
                placements_df.select("sequence_id", "offset", "length").collect()
            )
        )
        == 512
    )

    unpacked = Counter(
        (doc_id, row.tokens[4 * start : 4 * end])
        for row in assemble_sequences(placements_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 512], strict=True
        )
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected.elements())


def test_packs_skewed_length_distribution_efficiently(spark):
    pieces = spark.range(30_000).selectExpr(
        "id DIV 2 AS doc_id", "0 AS piece", "IF(id % 3 = 0, 1 + id % 100, 7) AS length"
    )
    placements = (
        place_pieces(pieces, 100).select("sequence_id", "offset", "length").collect()
    )
    fills = validate_sequence_fills(placements)
    assert len(placements) == 30_000 and max(fills) <= 100
    assert len(fills) <= 1.02 * sum(fills) / 100


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        place_pieces(
            table(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 10
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        place_pieces(
            split_into_pieces(documents(spark, []), tokenizer_path())
        ).collect()
        == []
    )


def test_job_packs_sample_near_optimally(spark, sample_dir):
    placements_df = queries.packed_pieces(spark, sample_dir)
    pieces = expected_pieces(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    expected = Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        collect_multiset(
            placements_df.select("doc_id", "piece", "start", "length", "ids_crc32")
        )
        == expected
    )
    fills = validate_sequence_fills(
        placements_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(fills) <= 2048 and len(fills) <= math.ceil(1.005 * sum(fills) / 2048)
