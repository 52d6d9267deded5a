"""An inverted index for finding the earliest excerpt that shares a passage with a query excerpt.

Excerpts are arrays of shingles. Candidates are pruned only if they cannot reach the similarity
threshold, which avoids pairwise comparison of excerpts that share a frequent line too short to be a
passage. All windows are searched together, in fixed-size chunks regardless of the number of pairs.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from uptake.llm.arrays import changes, expand_ranges, mix64, sizes_to_offsets

# Excerpts checked per step, one for each bit of a uint64 bitset.
STEP = 64
BIT_MASKS = np.uint64(1) << np.arange(STEP, dtype=np.uint64)
LOWER_BIT_MASKS = np.cumulative_sum(BIT_MASKS, include_initial=True)

SHINGLES_PER_CHUNK = 2**16


class WindowQueries(NamedTuple):
    """Windows from `first` to `last` of an `excerpt`, to search for in excerpts with index < `before`."""

    excerpt: np.ndarray
    first: np.ndarray
    last: np.ndarray
    before: np.ndarray


class CandidatePairs(NamedTuple):
    """Pairs of a query (`ask`) and a candidate excerpt (`other`).

    Each pair shares `sizes` shingles, at positions `here` in the query and `there` in the candidate.
    """

    ask: np.ndarray
    other: np.ndarray
    sizes: np.ndarray
    here: np.ndarray
    there: np.ndarray


class ExcerptIndex:
    """Maps shingles to excerpts, for finding passages of a minimum `length` and `similarity`.

    Consecutive excerpts can be split into groups of the given sizes, and then match only within
    their group. A *position* is a shingle's index in the concatenation of all excerpts.
    """

    def __init__(
        self,
        excerpts: Sequence[np.ndarray],
        length: int,
        similarity: float,
        group_sizes: Sequence[int] | None = None,
    ):
        self.excerpts = excerpts
        self.length = length
        self.similarity = similarity
        sizes = [len(excerpt) for excerpt in excerpts]
        group_sizes = group_sizes or [len(excerpts)]
        self.offsets = sizes_to_offsets(sizes)
        self.leaders = np.repeat(sizes_to_offsets(group_sizes)[:-1], group_sizes)
        salts = mix64(self.leaders.view(np.uint64))
        codes, order = _factorize_and_sort(
            np.concatenate(excerpts) + np.repeat(salts, sizes)
        )
        excerpt_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        is_first = changes(codes) | changes(excerpt_ids)

        # Per position: the shingle's code, and its previous and next occurrence in the excerpt.
        self.codes, self.previous, self.following = np.full(
            (3, len(order)), -1, np.int32
        )
        repeat_idx = np.flatnonzero(~is_first)
        self.codes[order] = codes
        self.previous[order[repeat_idx]] = order[repeat_idx - 1]
        self.following[order[repeat_idx - 1]] = order[repeat_idx]
        self.repeats = np.flatnonzero(self.previous >= 0)

        # Per posting (code, excerpt): the first position. Per code: earliest excerpt and excerpt count.
        self.places = order[is_first]
        excerpt_ids = excerpt_ids[is_first]
        self.ranks = (np.arange(len(sizes)) - self.leaders).astype(np.int32)[
            excerpt_ids
        ]
        code_starts = np.flatnonzero(changes(codes[is_first])).astype(np.int32)
        self.earliest = excerpt_ids[code_starts]
        self.crowds = np.diff(code_starts, append=np.int32(len(excerpt_ids)))

    def earliest_matches(
        self, queries: WindowQueries
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (query, earliest matching excerpt, start, end, similarity) for each matched query."""
        is_pending = np.ones(len(queries.excerpt), bool)
        for pairs in self._pairs(queries, is_pending):
            for pair, *match in sorted(self._matches(queries, pairs)):
                if is_pending[query_id := pairs.ask[pair]]:
                    is_pending[query_id] = False
                    yield query_id, pairs.other[pair], *match

    def partners(
        self, query_excerpt: np.ndarray, first: int, last: int, before: int
    ) -> Iterator[int]:
        """Yield, in order, excerpt indices below `before` that may share a passage covering the window.

        The window runs from `first` to `last` of `query_excerpt`, which must be an indexed excerpt.
        """
        excerpt_id = next(
            i
            for i, excerpt in enumerate(self.excerpts)
            if np.array_equal(excerpt, query_excerpt)
        )
        queries = WindowQueries(*np.array([[excerpt_id], [first], [last], [before]]))
        for pairs in self._pairs(queries, np.ones(1, bool)):
            yield from pairs.other

    def _pairs(
        self, queries: WindowQueries, is_pending: np.ndarray
    ) -> Iterator[CandidatePairs]:
        """Yield candidate pairs for the queries that are still pending, earliest excerpts first."""
        chunks = _split_into_chunks(np.diff(self.offsets)[queries.excerpt])
        chunk_results = zip(*(self._seen_places(queries, chunk) for chunk in chunks))
        position_queries, positions, *masks = map(np.concatenate, chunk_results)
        if not len(positions):
            return
        query_starts = np.flatnonzero(changes(position_queries))
        codes = self.codes[positions]
        query_ids = position_queries[query_starts]
        sizes = np.diff(query_starts, append=len(positions))
        masks = [
            (codes[mask], np.flatnonzero(changes(position_queries[mask])))
            for mask in masks
        ]
        group_starts = self.leaders[queries.excerpt[query_ids]]
        num_earlier = queries.before[query_ids] - group_starts
        bitsets = np.zeros(len(self.crowds), np.uint64)
        posting_starts = np.zeros_like(self.crowds)
        for offset in range(0, num_earlier.max(), STEP):
            if not (is_pending[query_ids] & (num_earlier > offset)).any():
                return
            postings = np.flatnonzero(
                (self.ranks >= offset) & (self.ranks < offset + STEP)
            )
            step_codes = self.codes[self.places[postings]]
            code_starts = np.flatnonzero(changes(step_codes))
            step_codes = step_codes[code_starts]
            bitsets[step_codes] = np.bitwise_or.reduceat(
                BIT_MASKS[self.ranks[postings] - offset], code_starts
            )
            posting_starts[step_codes] = postings[code_starts]
            candidates = LOWER_BIT_MASKS[
                (num_earlier - offset).clip(0, STEP) * is_pending[query_ids]
            ]
            for required_codes, starts in masks:
                candidates &= np.bitwise_or.reduceat(bitsets[required_codes], starts)
            active_rows = np.flatnonzero(candidates)
            bits, rows = np.nonzero(BIT_MASKS[:, None] & candidates[active_rows])
            rows = active_rows[rows]
            for chunk in _split_into_chunks(sizes[rows]):
                if not (chunk := chunk[is_pending[query_ids[rows[chunk]]]]).size:
                    continue
                bit, row = bits[chunk], rows[chunk]
                pair, idx = expand_ranges(query_starts[row], sizes[row])
                code = codes.take(idx)
                # Shift the candidate's bit to the top, so the popcount gives the rank of its posting.
                shifted = bitsets.take(code) << (STEP - 1 - bit).astype(np.uint64).take(
                    pair
                )
                shared = np.flatnonzero(shifted >= BIT_MASKS[-1])
                posting = (
                    posting_starts.take(code.take(shared))
                    + np.bitwise_count(shifted.take(shared))
                    - 1
                )
                num_shared = np.diff(
                    np.searchsorted(shared, sizes_to_offsets(sizes[row]))
                )
                shared_positions = positions.take(idx.take(shared)), self.places.take(
                    posting
                )
                yield CandidatePairs(
                    query_ids[row],
                    group_starts[row] + offset + bit,
                    num_shared,
                    *shared_positions,
                )
            bitsets[step_codes] = 0

    def _seen_places(
        self, queries: WindowQueries, chunk: np.ndarray
    ) -> list[np.ndarray]:
        """Return the queries that may match, with their positions whose shingle is in an earlier excerpt.

        Also returns three masks, and a candidate must share at least one position in each: possible
        passage starts, possible passage ends, and endpoints outside the span with the most postings.
        """
        origins = self.offsets[queries.excerpt[chunk]]
        sizes = self.offsets[queries.excerpt[chunk] + 1] - origins
        (row, positions), offsets = expand_ranges(origins, sizes), sizes_to_offsets(
            sizes
        )
        idx = np.arange(len(positions))
        codes = self.codes[positions]
        stop = np.repeat(offsets[1:], sizes)
        first, last = (
            np.repeat(offsets[:-1] + bound[chunk], sizes)
            for bound in (queries.first, queries.last)
        )
        seen = self.earliest.take(codes) < np.repeat(queries.before[chunk], sizes)

        # Jaccard similarity is set-based, so only a shingle's nearest occurrence on either side can
        # raise the score, and only one of its occurrences can lower it.
        pivot = positions[first]
        following = self.following[positions]
        is_left = idx < first
        can_lower = (is_left & (following < 0)) | (
            ~is_left & (self.previous[positions] < pivot)
        )
        can_raise = can_lower | (is_left & (following > pivot))
        weights = (seen & can_raise) * (1 - self.similarity) - (
            ~seen & can_lower
        ) * self.similarity

        # Offset each query's prefix sums far below the previous ones, so no dense range spans two queries.
        prefix_sums = np.cumsum(weights) - row * (2 * sizes.max() + 1)
        prefix_min = np.minimum.accumulate(
            np.where(seen, prefix_sums - weights, np.inf)
        )
        suffix_max = np.maximum.accumulate(np.where(seen, prefix_sums, -np.inf)[::-1])[
            ::-1
        ]
        max_start = np.minimum(first, idx - self.length + 1)
        min_end = np.maximum(last, idx + self.length - 1)
        # Allow a small tolerance, so that rounding error never prunes an excerpt.
        starts = suffix_max.take(min_end, mode="clip") - prefix_sums + weights > -1e-3
        ends = prefix_sums - prefix_min.take(max_start, mode="clip") > -1e-3
        starts &= seen & (idx <= first) & (min_end < stop)
        ends &= seen & (idx >= last) & (max_start >= 0)

        # A passage has an endpoint outside any shorter span, so skip the span with the most postings.
        cum_postings = sizes_to_offsets(self.crowds.take(codes) * (starts | ends))
        span_postings = (
            cum_postings[np.minimum(idx + self.length - 1, stop)] - cum_postings[:-1]
        )
        skip_start = np.repeat(_segment_argmax(span_postings, offsets), sizes)
        masks = (
            starts,
            ends,
            (starts | ends)
            & ((idx < skip_start) | (idx >= skip_start + self.length - 1)),
        )
        may_match = np.all(
            [np.logical_or.reduceat(mask, offsets[:-1]) for mask in masks], axis=0
        )
        selected = np.flatnonzero(seen & np.repeat(may_match, sizes))
        ids_and_positions = chunk[row[selected]].astype(np.int32), positions[
            selected
        ].astype(np.int32)
        return [*ids_and_positions, *(mask[selected] for mask in masks)]

    def _matches(
        self, queries: WindowQueries, pairs: CandidatePairs
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (pair, start, end, similarity) for each pair with a similar range covering its window.

        A range starts and ends on a shared shingle. If it is below the similarity threshold, or has
        a gap long enough to be a passage itself, it is split at the texts' longest divergence.
        """
        query_pos = pairs.here
        candidate_pos = self._lined_up(pairs)
        origins = self.offsets[queries.excerpt[pairs.ask]]
        window_first = origins + queries.first[pairs.ask]
        window_last = origins + queries.last[pairs.ask]
        gaps = np.diff(query_pos, append=query_pos[-1])
        previous = self.previous.take(query_pos)
        divergence = np.maximum(
            gaps, np.abs(np.diff(candidate_pos, append=candidate_pos[-1]))
        )
        pair = np.flatnonzero(pairs.sizes >= self.similarity * self.length)
        first = sizes_to_offsets(pairs.sizes)[pair]
        last = first + pairs.sizes[pair] - 1
        while True:
            start, end = query_pos[first], query_pos[last] + 1
            is_valid = (
                (end - start >= self.length)
                & (start <= window_first[pair])
                & (window_last[pair] < end)
            )
            if not is_valid.any():
                return
            pair, first, last, start, end = (
                arr[is_valid] for arr in (pair, first, last, start, end)
            )
            offsets = sizes_to_offsets(sizes := last - first + 1)
            heads, tails = offsets[:-1], offsets[1:] - 1
            idx = np.arange(offsets[-1]) + np.repeat(first - heads, sizes)
            range_gaps = gaps.take(idx)
            matched = candidate_pos.take(idx)
            range_gaps[tails] = 0
            no_long_gap = np.maximum.reduceat(range_gaps, heads) <= self.length
            candidate_range = (
                np.minimum.reduceat(matched, heads),
                np.maximum.reduceat(matched, heads) + 1,
            )
            repeat_idx = np.flatnonzero(previous.take(idx) >= np.repeat(start, sizes))
            num_shared = sizes - np.diff(np.searchsorted(repeat_idx, offsets))
            similarity = num_shared / (
                self._distinct(start, end)
                + self._distinct(*candidate_range)
                - num_shared
            )
            is_match = no_long_gap & (similarity >= self.similarity)
            results = pair, start - origins[pair], end - origins[pair], similarity
            yield from zip(*(arr[is_match].tolist() for arr in results))
            range_gaps = np.where(
                np.repeat(no_long_gap, sizes), divergence.take(idx), range_gaps
            )
            range_gaps[tails] = 0
            split_idx = idx[_segment_argmax(range_gaps, offsets)]
            pair, first, last, split_idx = (
                arr[~is_match] for arr in (pair, first, last, split_idx)
            )
            is_left = window_last[pair] <= query_pos[split_idx]
            first, last = np.where(is_left, first, split_idx + 1), np.where(
                is_left, split_idx, last
            )

    def _lined_up(self, pairs: CandidatePairs) -> np.ndarray:
        """Return candidate positions, aligning repeated shingles to the median shift where possible."""
        if (self.following.take(pairs.there) < 0).all():
            return pairs.there
        pair_keys = np.arange(len(pairs.sizes)) << 32
        shifts = np.sort(pairs.there - pairs.here + np.repeat(pair_keys, pairs.sizes))
        median_shifts = (
            shifts[sizes_to_offsets(pairs.sizes)[:-1] + pairs.sizes // 2] - pair_keys
        )
        per_pair = (
            median_shifts,
            self.offsets[pairs.other],
            self.offsets[pairs.other + 1] - 1,
        )
        shift, min_pos, max_pos = (
            np.repeat(values, pairs.sizes) for values in per_pair
        )
        aligned = np.minimum(np.maximum(pairs.here + shift, min_pos), max_pos)
        is_equal = self.codes.take(aligned) == self.codes.take(pairs.here)
        return np.where(is_equal, aligned.astype(np.int32), pairs.there)

    def _distinct(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the distinct shingles in each range of positions."""
        repeat_starts = np.searchsorted(self.repeats, starts)
        range_ids, idx = expand_ranges(
            repeat_starts, np.searchsorted(self.repeats, ends) - repeat_starts
        )
        is_duplicate = self.previous[self.repeats[idx]] >= starts[range_ids]
        return (
            ends - starts - np.bincount(range_ids[is_duplicate], minlength=len(starts))
        )


def _factorize_and_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dense integer code and original index, sorted by code and then index."""
    order = np.argsort(values)
    codes = np.cumsum(changes(values[order]), dtype=np.int32) - 1
    order |= codes.astype(np.int64) << 32
    order.sort()
    return codes, order.astype(np.int32)


def _split_into_chunks(sizes: np.ndarray) -> list[np.ndarray]:
    """Split item indices into consecutive chunks of about SHINGLES_PER_CHUNK shingles each."""
    chunk_starts = np.flatnonzero(
        changes(sizes_to_offsets(sizes)[:-1] // SHINGLES_PER_CHUNK)
    )
    return np.split(np.arange(len(sizes)), chunk_starts[1:])


def _segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the maximum in each segment. Ties resolve to the middle occurrence."""
    maxima = np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    max_idx = np.flatnonzero(values == maxima)
    bounds = np.searchsorted(max_idx, offsets)
    return max_idx[(bounds[:-1] + bounds[1:]) // 2]
