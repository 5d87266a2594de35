"""Split texts into overlapping segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al., 2004). It
depends only on the window's content, so it can be used as the shuffle key when searching for duplicate substrings.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from creditloom.llm.batches import changes

WINDOWS_PER_BATCH = 1 << 15
MAX_WINDOWS_PER_SEGMENT = 1024
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each window belongs to exactly one segment."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: (
        np.ndarray
    )  # whether the anchor may occur twice in the run, so the run may contain duplicate windows


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Segments:
    """Split each text ``data[offsets[i]:offsets[i + 1]]`` into segments. Texts must be at least one window long."""
    batch_results = [
        _find_anchor_changes(data, offsets, batch_start, window_size, anchor_length)
        for batch_start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH)
    ]
    starts, anchors = map(np.concatenate, zip(*batch_results))
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window_size <= offsets[text_ids + 1]
    starts = starts[in_bounds]
    anchors = anchors[in_bounds]
    text_ids = text_ids[in_bounds]

    run_starts = np.flatnonzero(changes(anchors) | changes(text_ids))
    anchor_recurs = np.diff(run_starts, append=len(starts)) > 1
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    text_ids = text_ids[run_starts]
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[text_ids + 1] - window_size + 1
        )
        - starts
    )

    n_segments = -(-n_windows // MAX_WINDOWS_PER_SEGMENT)
    run_ids = np.repeat(np.arange(len(run_starts)), n_segments)
    offset_in_run = (
        np.arange(len(run_ids)) - (np.cumsum(n_segments) - n_segments)[run_ids]
    ) * MAX_WINDOWS_PER_SEGMENT
    lengths = (
        np.minimum(n_windows[run_ids] - offset_in_run, MAX_WINDOWS_PER_SEGMENT)
        + window_size
        - 1
    )
    return Segments(
        text_ids[run_ids],
        (starts - offsets[text_ids])[run_ids] + offset_in_run,
        lengths,
        anchors[run_ids],
        anchor_recurs[run_ids],
    )


def _find_anchor_changes(
    data: np.ndarray,
    offsets: np.ndarray,
    batch_start: int,
    window_size: int,
    anchor_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows in a batch that start a text or have a new anchor position."""
    hashes = (
        data[batch_start : batch_start + WINDOWS_PER_BATCH + window_size - 1].astype(
            np.uint64
        )
        * HASH_MULTIPLIER
    )
    for shift in _doubling_shifts(anchor_length):
        left = hashes[:-shift]
        hashes = (left ^ (left >> np.uint64(29))) * HASH_MULTIPLIER + hashes[shift:]

    position_mask = np.uint64((1 << (WINDOWS_PER_BATCH + window_size).bit_length()) - 1)
    minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_size - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

    is_boundary = changes(minimizers)
    is_boundary[
        offsets[
            slice(
                *np.searchsorted(offsets, [batch_start, batch_start + len(minimizers)])
            )
        ]
        - batch_start
    ] = True
    window_starts = np.flatnonzero(is_boundary)
    return batch_start + window_starts, hashes[
        minimizers[window_starts] & position_mask
    ].view(np.int64)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to ``width`` elements by doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
