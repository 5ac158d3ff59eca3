"""Pack tokenised documents into training sequences, minimising padding and document splits.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
whose size depends only on the capacity. Each piece is then assigned a position from its rank among
pieces of the same length. The result matches packing the whole corpus in one sequential pass.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    struct,
    when,
)

from docketry.distributed.measures import RowNumber
from docketry.distributed.ordering import Ordering
from docketry.functions.columns import create_literal_df
from docketry.llm.tokenizing import read_tokenizer, text_encoder
from docketry.llm.workers import apply_text_udf
from docketry.session import materialize_as_table

# Token ids are packed as little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """Assigns ``pieces`` equal-length pieces, from ``first_rank`` on, to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def pack_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids).astype(PACKED_ID_DTYPE).tobytes()


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Tokenise each ``text``, append the separator, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``tokens`` (little-endian unsigned 32-bit ids). A null or empty text yields only the
    separator. Every row is processed, including duplicates and rows with a null id. Other columns
    are ignored.
    """
    definition = read_tokenizer(tokenizer_file)
    separator = pack_ids([separator_id])
    max_bytes = capacity * PACKED_ID_DTYPE.itemsize

    def encode_and_split(texts: list[bytes]) -> list[list[bytes]]:
        token_ids = text_encoder(definition).encode(texts)
        encoded = (pack_ids(ids.values) + separator for ids in token_ids)
        return [
            [ids[i : i + max_bytes] for i in range(0, len(ids), max_bytes)]
            for ids in encoded
        ]

    pieces = posexplode(apply_text_udf(docs, encode_and_split, "array<binary>")).alias(
        "piece", "tokens"
    )
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("tokens") / PACKED_ID_DTYPE.itemsize).cast("bigint").alias("length"),
        "tokens",
    )


def place_pieces(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``; both start at 0 and leave no gaps.

    Each row must have a ``length`` from 1 to ``capacity``. Pieces of the same length are ranked by
    the integer columns in ``order``. Tied rows still get distinct positions.
    """
    pieces = materialize_as_table(pieces.drop("sequence_id", "offset"))
    is_invalid = col("length").isNull() | ~col("length").between(1, capacity)
    length_counts = pieces.groupBy(when(~is_invalid, col("length"))).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = create_literal_df(
        pieces.sparkSession,
        (placement._asdict() for placement in plan_packing(histogram, capacity)),
        ", ".join(f"{field} bigint" for field in Placement._fields),
    )

    sort_keys = [f"order_{index}" for index in range(len(order))]
    nested = pieces.select(struct("*"), "length", *order).toDF(
        "row", "length", *sort_keys
    )
    ranked = Ordering.fit(nested, by=sort_keys, within=["length"]).scan(
        nested, number=RowNumber()
    )
    index = col("number") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", index, col("per_sequence")
    )
    offset = col("offset") + index % col("per_sequence") * col("length")
    return (
        ranked.join(broadcast(plan), "length")
        .filter(index.between(0, col("pieces") - 1))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens``, ``doc_ids`` and piece ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "tokens")))
    return placed.groupBy("sequence_id").agg(
        aggregate(pieces["tokens"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "tokens"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a bin-packing plan for ``histogram[length]`` pieces of each length.

    At most two pieces longer than a third of the capacity fit in a sequence. These are paired
    greedily: the longest with the longest that still fits. The smaller pieces are then packed by
    best-fit decreasing.

    Each length creates or splits at most a few runs of identical sequences, and filling a run at
    least halves its free space, so the plan has O(capacity * log(capacity)) entries regardless of
    the number of pieces.
    """
    packer = _Packer(histogram, capacity)
    packer.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._waiting = dict(histogram)
        self._capacity = capacity
        self._opened = 0
        self._runs: list[_SequenceRun] = []

    def match(self, lengths: list[int]) -> None:
        """Place all pieces of the given ``lengths`` (sorted ascending), singly or in pairs."""
        remaining = self._waiting
        while lengths:
            longest = lengths[-1]
            n_candidates = bisect_right(lengths, self._capacity - longest)
            if n_candidates == len(lengths) and remaining[longest] == 1:
                n_candidates -= 1
            matched = (
                [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
            )
            run = self._open(
                min(remaining[length] // matched.count(length) for length in matched)
            )
            for length in matched:
                run = self._fill(run, length, per_sequence=1)
                if not remaining[length]:
                    lengths.remove(length)
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place all pieces of one length by best fit, which keeps choosing a gap until it fills."""
        while remaining := self._waiting[length]:
            best_index = bisect_left(self._runs, length, key=lambda run: run.gap)
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(max(1, remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            used = min(run.sequences, remaining // per_sequence)
            if used < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + used, run.sequences - used),
                )
            insort(
                self._runs,
                self._fill(run._replace(sequences=used), length, per_sequence),
            )

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._opened += n_sequences
        return _SequenceRun(self._capacity, self._opened - n_sequences, n_sequences)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        n_pieces = run.sequences * per_sequence
        offset = self._capacity - run.gap
        rank = self._histogram[length] - self._waiting[length]
        self.placements.append(
            Placement(length, rank, n_pieces, run.first, per_sequence, offset)
        )
        self._waiting[length] -= n_pieces
        return run._replace(gap=run.gap - per_sequence * length)
