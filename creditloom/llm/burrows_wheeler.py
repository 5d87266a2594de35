"""Burrows-Wheeler transforms (BWTs) of small shards, merged by interleave refinement.

The merge follows Holt and McMillan (2014), and tracks block boundaries and skips resolved
blocks as in Egidi and Manzini (2017). Suffixes are sorted only within their own shard.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from creditloom.llm.batches import changes

SHARD_BYTES = 1 << 15


class ShardedBWT(NamedTuple):
    """Concatenated BWT rows of one or more shards. Each row represents a suffix of one string."""

    symbol: np.ndarray  # the byte preceding the suffix
    longer: np.ndarray  # LF mapping: the row of the suffix that starts at that byte
    string: np.ndarray
    offset: np.ndarray


def build_sharded_bwt(strings: Sequence[bytes], n_shards: int) -> ShardedBWT:
    """Build one BWT per shard, assigning strings round-robin so that similar adjacent strings are separated."""
    shards, n_rows = [], 0
    for shard_id in range(min(n_shards, len(strings))):
        shard = _build_bwt(strings[shard_id::n_shards])
        shards.append(
            shard._replace(
                longer=shard.longer + n_rows, string=shard_id + n_shards * shard.string
            )
        )
        n_rows += len(shard.symbol)
    return ShardedBWT(*map(np.concatenate, zip(*shards)))


def refine_interleave(
    bwt: ShardedBWT, interleave: np.ndarray, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine an interleave of BWT rows sorted by an h-byte prefix into one sorted by an (h + 1)-byte prefix.

    A block is a run of rows that share the prefix. Reading the BWTs in interleave order and stably
    sorting the rows by symbol prepends one byte to each suffix, so no suffix comparisons are needed.
    """
    symbols = bwt.symbol.take(interleave)
    order = np.argsort(symbols, kind="stable")
    block_ids = np.cumsum(is_block_start, dtype=np.int32)
    return bwt.longer.take(interleave.take(order)), changes(
        block_ids.take(order)
    ) | changes(symbols.take(order))


def find_repeated_windows(
    strings: Sequence[bytes], counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string indices and offsets of all ``window_size``-byte windows that occur more than once.

    String i represents ``counts[i]`` identical strings, so each of its rows is an interval of that many suffixes.
    The merge starts from the suffixes that directly follow a full window. After h passes, the rows in a block
    share an h-byte prefix; singleton blocks are resolved and dropped from later passes. The blocks
    remaining after ``window_size`` passes are the repeated intervals of the merged suffix array.
    """
    bwt = build_sharded_bwt(strings, max(2, sum(map(len, strings)) // SHARD_BYTES))
    interleave = np.flatnonzero(bwt.offset >= window_size)
    is_block_start = np.arange(len(interleave)) == 0
    for _ in range(window_size):
        interleave, is_block_start = refine_interleave(bwt, interleave, is_block_start)
        is_unresolved = _in_multi_row_block(is_block_start)
        interleave = interleave[is_unresolved]
        is_block_start = is_block_start[is_unresolved]
        if not len(interleave):
            break

    n_windows = np.array([max(len(string) - window_size + 1, 0) for string in strings])
    first_window = np.cumsum(n_windows) - n_windows
    is_repeated = np.repeat(counts > 1, n_windows)
    is_repeated[first_window[bwt.string[interleave]] + bwt.offset[interleave]] = True
    string_ids = np.repeat(np.arange(len(strings)), n_windows)[is_repeated]
    return string_ids, np.flatnonzero(is_repeated) - first_window[string_ids]


def _in_multi_row_block(is_block_start: np.ndarray) -> np.ndarray:
    is_singleton = is_block_start.copy()
    is_singleton[:-1] &= is_block_start[1:]
    return ~is_singleton


def _build_bwt(strings: Sequence[bytes]) -> ShardedBWT:
    """Build the BWT of one shard. Each string ends in a unique sentinel that sorts before all bytes."""
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    codes = text.astype(np.int64) + len(strings)
    codes[ends - 1] = np.arange(len(strings))

    suffix_array = _build_suffix_array(codes)
    string_ids = np.repeat(np.arange(len(strings)), sizes)[suffix_array]
    offsets = suffix_array - (ends - sizes)[string_ids]
    symbols = text[suffix_array - 1]
    proper_suffix_rows = np.flatnonzero(offsets)
    lf_mapping = np.zeros(len(text), np.int64)
    lf_mapping[
        proper_suffix_rows[np.argsort(symbols[proper_suffix_rows], kind="stable")]
    ] = np.arange(len(strings), len(text))
    return ShardedBWT(symbols, lf_mapping, string_ids, offsets)


def _build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last code must be unique."""
    size = len(codes)
    bits_per_code = int(codes.max()).bit_length() or 1
    prefix_length = 63 // bits_per_code
    padded = np.pad(codes, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_code
        keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        sorted_suffixes = suffix_array[tied_rows] = suffix_array[tied_rows[order]]
        is_block_start = changes(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied_rows * is_block_start)
        tied_rows = tied_rows[_in_multi_row_block(is_block_start)]
        keys = (
            ranks[suffix_array[tied_rows]] * size
            + ranks[suffix_array[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
