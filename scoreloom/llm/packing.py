"""Pack documents into training sequences in id order, choosing split points by dynamic programming.

The corpus is partitioned into id ranges with roughly equal amounts of text. Each task streams its ranges in
batches of a few megabytes and finds the minimum-cost splits for each batch. Range and batch boundaries depend
only on the data, so packing is deterministic across clusters and task retries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import concat_ranges, run_offsets
from scoreloom.llm.id_ranges import partition_by_id_range
from scoreloom.llm.tasks import CachedBroadcast, chunk_texts, sanitize_text
from scoreloom.llm.tokens import TextEncoder, TokenBatch

PIECE_SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence lengths and split penalties, with penalties measured in padding tokens.

    Splitting between documents is free, and splitting between sentences costs ``sentence_penalty``. A sentence
    longer than 1/16 of the ``window`` may also be split at multiples of that length, costing ``truncation_penalty``.

    Sequences are padded to the window size unless their length is exactly one of ``short_lengths``, which the
    trainer batches by length.
    """

    end_id: int
    window: int = 2048
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    stretch_bytes: int = 2**22
    short_lengths: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.window < 1 or not all(
            0 < length < self.window for length in self.short_lengths
        ):
            raise ValueError(
                "the window must hold a token, and short lengths must lie between 0 and the window"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign every token to exactly one piece of one sequence.

    Returns one row per piece: the integer id, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id``, the ``offset`` in that sequence, and ``token_ids`` as little-endian uint32 values. Sequence ids
    increase with document ids but are not consecutive. The tokenizer file is read once, on the driver.

    Null or empty texts produce only the end token, and long texts span sequences. Duplicate rows are each packed.
    Null ids sort first. Rows sharing an id are ordered deterministically by their texts and spread across tasks
    if there are many. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder = CachedBroadcast(
        docs.sparkSession, TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts = docs.select(F.col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "id", "text"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice].to_pydict()
            for batch in batches
            for row_slice in chunk_texts(batch["text"])
        )
        counted_rows = (
            row
            for chunk in chunks
            for row in zip(chunk["range"], chunk["id"], chunk["text"], chunk["copies"])
        )
        rows = (row for *row, copies in counted_rows for _ in range(copies))
        for range_id, range_rows in groupby(rows, itemgetter(0)):
            next_sequence_id = range_id << _SEQUENCE_BITS
            for doc_ids, batch_texts in _batch_documents(
                range_rows, config.stretch_bytes
            ):
                pieces = _pieces(
                    doc_ids, encoder.get().encode(batch_texts), config, next_sequence_id
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    # Range sizes vary, so target less than a full batch to make small trailing batches rare.
    return (
        partition_by_id_range(texts, 0.75 * config.stretch_bytes)
        .mapInArrow(pack_partition, PIECE_SCHEMA)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``piece_offsets`` for attention masks, and padded ``token_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_bytes = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    n_tokens = F.sum("length")
    padded_length = F.when(
        n_tokens.isin(*config.short_lengths), n_tokens.cast("int")
    ).otherwise(config.window)
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
        F.rpad(
            token_bytes, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("token_ids"),
    )


def find_optimal_splits(
    positions: Sequence[int],
    penalties: Sequence[int],
    window: int,
    short_lengths: Sequence[int] = (),
) -> list[int]:
    """Return the split points, from 0 to the last position, that minimize padding plus penalties.

    ``positions`` must ascend from 0 in steps of at most ``window``. Reaching j from i costs
    ``cost[i] + window - (position[j] - position[i]) + penalty[j]``, so the best i within the window minimizes
    ``cost + position`` and is at the front of a monotonic queue on that sum. The few i that are exactly one of
    ``short_lengths`` before j need no padding and are checked as well.
    """
    position_array = np.array(positions)
    window_starts = np.searchsorted(
        position_array, position_array[1:] - window
    ).tolist()
    exact_starts = _find_exact_fit_starts(position_array, short_lengths)
    queue, totals, predecessors = deque([0]), [0], [0]
    for end, window_start, penalty, starts in zip(
        count(1), window_starts, penalties[1:], exact_starts[1:]
    ):
        while (best_start := queue[0]) < window_start:
            queue.popleft()
        total = totals[best_start] + window
        for start in starts:
            if (
                unpadded_total := totals[start] + positions[end] - positions[start]
            ) < total:
                total, best_start = unpadded_total, start
        total += penalty
        while queue and totals[queue[-1]] >= total:
            queue.pop()
        queue.append(end)
        totals.append(total)
        predecessors.append(best_start)
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return position_array[split_indices[::-1]].tolist()


def _find_exact_fit_starts(
    positions: np.ndarray, lengths: Sequence[int]
) -> list[tuple[int, ...]]:
    """For each position, return the indices of positions that precede it by exactly one of ``lengths``."""
    starts: list[tuple[int, ...]] = [()] * len(positions)
    for length in lengths:
        ends = np.flatnonzero(np.isin(positions - length, positions, kind="table"))
        for end, start in zip(
            ends.tolist(), np.searchsorted(positions, positions[ends] - length).tolist()
        ):
            starts[end] += (start,)
    return starts


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union of two sorted arrays. Merging is many times faster than the hashing in ``np.union1d``."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return merged[run_offsets(merged)[:-1]]


def _batch_documents(
    rows: Iterable[tuple], target_size: int
) -> Iterator[tuple[list[int | None], list[str]]]:
    doc_ids, texts, size = [], [], 0
    for _, doc_id, text in rows:
        if size >= target_size:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text) + 8
    yield doc_ids, texts


def _get_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end, and their penalties."""
    boundaries = _sorted_union(doc_offsets, sentence_ends)
    step = max(1, config.window // 16)
    n_forced = (np.diff(boundaries) - 1) // step
    forced_splits = np.repeat(boundaries[:-1], n_forced) + step * concat_ranges(
        np.ones_like(n_forced), n_forced
    )
    positions = np.sort(np.concatenate([boundaries, forced_splits]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, forced_splits)] = config.truncation_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pieces(
    doc_ids: list[int | None],
    tokens: TokenBatch,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(tokens.ids, tokens.offsets[1:], config.end_id).astype(
        "<u4", copy=False
    )
    doc_offsets = tokens.offsets + np.arange(len(tokens.offsets))
    # Treat the end token as part of the document's last sentence.
    inner_ends = tokens.sentence_ends[~np.isin(tokens.sentence_ends, tokens.offsets)]
    inner_ends += np.searchsorted(tokens.offsets, inner_ends) - 1
    positions, penalties = _get_split_candidates(doc_offsets, inner_ends, config)
    splits = np.array(
        find_optimal_splits(positions, penalties, config.window, config.short_lengths)
    )

    piece_boundaries = _sorted_union(splits, doc_offsets)
    starts = piece_boundaries[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(offsets, starts, "right") - 1
        for offsets in (doc_offsets, splits)
    )
    return pa.record_batch(
        {
            "id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "token_ids": pa.array(
                [piece.tobytes() for piece in np.split(token_ids, starts[1:])],
                pa.binary(),
            ),
        }
    )
