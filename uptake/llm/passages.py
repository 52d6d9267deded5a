"""Remove passages that are near duplicates of a passage in an earlier document.

Passages are compared by the Jaccard similarity of their word shingles.

1. For each hash function, group a text's subsequences into compact windows by MinHash value.
2. Interval-join the windows within each band of hash functions, grouping the subsequences that
   agree on every hash in the band.
3. Shuffle by signature and pair each window with the earliest window that has the same signature.
   The number of pairs is therefore linear, not quadratic, in a passage's number of occurrences.
4. The earliest window may contain only part of a passage shared by later ones, so also pair every
   minimum-length run around the later windows with its own first occurrence.
5. Merge neighbouring pairs with the same source into a candidate and verify it on all its shingles.
6. Compare each window not covered by a verified passage with the other earlier occurrences of its
   signature, in order, until one matches or none remain.

Only verified passages are removed, and no document that repeats a passage verbatim is missed. As
with any MinHash search, an edited passage can be missed if it shares no signature with its source.
This mainly affects passages close to both the length and similarity thresholds; increasing `bands`
reduces these false negatives.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from uptake.llm import arrays
from uptake.llm.buckets import Records, pair_with_first_occurrence
from uptake.llm.compact_windows import cartesian_windows, join_windows
from uptake.llm.corpus import stored, get_texts_with_original_ids
from uptake.llm.excerpt_index import SHINGLES_PER_CHUNK, WindowQueries, ExcerptIndex
from uptake.operators.distribution import join_lookup, shuffle_partitions

# Deliberately low estimate, used only to choose the number of buckets.
BYTES_PER_WORD = 5

# Each tile compares about this many occurrences of a signature with as many unmatched windows.
WINDOWS_PER_TILE = 8192
ROWS_PER_BATCH = 2048

CANDIDATES = """
    doc_id long, first int, last int, start int, end int,
    source_id long, source_start int, source_end int
"""
WINDOWS = """
    windows array<struct<key: long, first: int, last: int, source_first: int, source_last: int>>
"""
# Verified ranges, as shingle offsets.
MATCHES = "doc_id long, start int, end int, source_id long, similarity double"
HOLDERS = """
    doc_id long, start int, shingles binary,
    key long, first int, last int, offered_in array<long>, asks_in array<long>
"""
RESULT = """
    doc_id long, n_bytes long,
    passages array<struct<start: long, end: long, source_id: long, similarity: double>>, kept binary
"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and MinHash LSH parameters for near-duplicate passage detection."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    hashes_per_band: int = 2

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(f"{self} cannot match anything")

    @property
    def min_shingles(self) -> int:
        """The minimum passage length, in shingles."""
        return self.min_words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """The number of context shingles included on each side of a window when comparing it."""
        return 2 * self.min_shingles


def remove_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_bytes`, its duplicate `passages` and the `kept` text.

    Each passage has a byte range, the `source_id` of the lower-id document it duplicates, and their
    `similarity`. Passages may overlap. The earliest occurrence is always retained. Words are split
    on whitespace and compared after ASCII lowercasing.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are
    dropped; for duplicate ids, the greatest text is used. Other columns are ignored.
    """
    texts, total_bytes = get_texts_with_original_ids(documents)
    originals = texts.where("original_id IS NULL")
    min_length = matching.min_shingles

    def find_candidates(
        rows: DataFrame,
        extract: Callable,
        expected_count: float,
        merge: Callable,
        schema: str,
    ) -> DataFrame:
        extract_records = partial(extract, matching=matching)
        candidates = pair_with_first_occurrence(
            rows, extract_records, ("first", "last"), expected_count, merge, schema
        )
        return stored(candidates, "candidates")

    windows_per_length = (
        matching.bands * matching.hashes_per_band * (matching.hashes_per_band + 1)
    )
    n_windows = total_bytes / BYTES_PER_WORD / min_length * windows_per_length
    merge_with_windows = partial(_candidates, margin=matching.margin, list_windows=True)
    lsh_candidates = find_candidates(
        originals,
        _band_signatures,
        n_windows,
        merge_with_windows,
        f"{CANDIDATES}, {WINDOWS}",
    )
    ranges_agg = collect_list(struct("first", "last")).alias("stretches")
    candidate_docs = originals.join(
        lsh_candidates.groupBy("doc_id").agg(ranges_agg), "doc_id"
    )
    n_runs = (
        lsh_candidates.agg(F.sum(col("last") - col("first") + min_length)).first()[0]
        or 0
    )
    exact_candidates = find_candidates(
        candidate_docs,
        _hash_min_length_runs,
        n_runs,
        partial(_candidates, margin=0),
        CANDIDATES,
    )

    matches = stored(
        _verify_candidates(
            lsh_candidates.drop("windows").union(exact_candidates), texts, matching
        ),
        "matches",
    )
    fallback_matches = stored(
        _match_uncovered_windows(
            _find_uncovered_window_candidates(lsh_candidates, matches), texts, matching
        ),
        "matches",
    )
    remove_passages = partial(
        _remove_passages,
        matching=matching,
        layout=to_arrow_schema(StructType.fromDDL(RESULT)),
    )
    deduplicated_df = texts.join(
        _group_matches_by_document(matches.union(fallback_matches)), "doc_id", "left"
    ).mapInArrow(remove_passages, RESULT)
    return deduplicated_df.withColumn("kept", col("kept").cast("string"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Verify the candidates whose source is an earlier document and return MATCHES rows."""
    excerpt = struct("source_id", "source_start", "source_end").alias("excerpt")
    candidates = candidates.where("source_id < doc_id").select(
        "doc_id", "start", "end", excerpt
    )
    texts = texts.select("doc_id", "text")
    excerpts = (
        candidates.groupBy(col("excerpt.source_id").alias("doc_id"))
        .agg(collect_set("excerpt").alias("excerpts"))
        .join(texts, "doc_id")
        .mapInArrow(
            partial(_extract_source_shingles, matching=matching),
            StructType([candidates.schema["excerpt"]]).add("shingles", "binary"),
        )
    )
    candidates_agg = collect_list(
        struct("excerpt.source_id", "start", "end", "shingles")
    ).alias("todo")
    candidates_by_doc = (
        join_lookup(
            candidates, excerpts, "excerpt", "doc_id", "inner", broadcast_limit=0
        )
        .groupBy("doc_id")
        .agg(candidates_agg)
    )
    return _map_partitions(
        texts.join(candidates_by_doc, "doc_id"),
        partial(_verify, matching=matching),
        MATCHES,
    )


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    """Collect each document's distinct matches into a `matches` array."""
    match = struct("start", "end", "source_id", "similarity")
    return matches.groupBy("doc_id").agg(collect_set(match).alias("matches"))


def _find_uncovered_window_candidates(
    lsh_candidates: DataFrame, matches: DataFrame
) -> DataFrame:
    """Collect uncovered `windows` and the other occurrences of their signatures, by document.

    A signature's occurrences are hashed into blocks and its uncovered windows into shards. Each
    (block, shard) pair forms one tile, which keeps tasks small even for skewed signatures.
    """

    def covers_window(match: Column) -> Column:
        return (match["start"] <= col("first")) & (col("last") < match["end"])

    is_covered = coalesce(exists("matches", covers_window), lit(False))
    later_windows = (
        lsh_candidates.join(_group_matches_by_document(matches), "doc_id", "left")
        .select("doc_id", "source_id", "matches", inline("windows"))
        .withColumn("is_open", (col("source_id") < col("doc_id")) & ~is_covered)
    )
    later_windows = stored(later_windows.drop("matches"), "windows")
    source_cols = "source_id", "source_first", "source_last"
    # Skip signatures with one later window: it was already compared with its only possible source.
    signatures = (
        later_windows.groupBy("key")
        .agg(
            *(F.min(name).alias(name) for name in source_cols),
            F.max(when(col("is_open"), col("doc_id"))).alias("last_open"),
            F.count("*").alias("n_later"),
            count_if("is_open").alias("n_open"),
        )
        .where("n_open > 0 AND n_later > 1")
    )
    signatures = stored(signatures, "signatures")
    first_windows = signatures.withColumnsRenamed(
        dict(zip(source_cols, ("doc_id", "first", "last")))
    )
    occurrences = (
        join_lookup(
            later_windows.drop(*source_cols),
            signatures.drop(*source_cols),
            "key",
            "doc_id",
            "inner",
        )
        .where("is_open OR doc_id < last_open")
        .unionByName(first_windows.withColumn("is_open", lit(False)))
    )
    n_blocks, n_shards = (
        ceil(col(name) / WINDOWS_PER_TILE) for name in ("n_later", "n_open")
    )
    block, shard = (
        pmod(xxhash64("doc_id", "first"), count) for count in (n_blocks, n_shards)
    )
    source_tiles = sequence(block * n_shards, (block + 1) * n_shards - 1).alias(
        "offered_in"
    )
    query_tiles = when(
        col("is_open"), sequence(shard, n_blocks * n_shards - 1, n_shards)
    )
    window = struct("key", "first", "last", source_tiles, query_tiles.alias("asks_in"))
    return occurrences.groupBy("doc_id").agg(collect_list(window).alias("windows"))


def _match_uncovered_windows(
    occurrences: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find the covering match with the earliest source for each uncovered window, as MATCHES rows."""
    joined_df = occurrences.join(texts.select("doc_id", "text"), "doc_id")
    query_tiles = coalesce("asks_in", array())
    tiles = (
        _map_partitions(
            joined_df, partial(_extract_window_contexts, matching=matching), HOLDERS
        )
        .withColumn("tile", explode(array_union("offered_in", query_tiles)))
        .withColumn("asks", array_contains(query_tiles, col("tile")))
        .drop("offered_in", "asks_in")
        .repartition(shuffle_partitions(occurrences), "key", "tile")
        .sortWithinPartitions("key", "tile", "doc_id", "first", "last")
    )
    search = partial(_search_tiles, matching=matching)
    return (
        _map_partitions(
            tiles, search, f"key long, first int, last int, place array<int>, {MATCHES}"
        )
        .groupBy("doc_id", "key", "first", "last")
        .agg(
            F.min(struct("source_id", "place", "start", "end", "similarity")).alias(
                "match"
            )
        )
        .select(
            "doc_id", "match.start", "match.end", "match.source_id", "match.similarity"
        )
    )


def _map_partitions(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to the rows of each partition using `mapInArrow`."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for output_rows in batched(transform(input_rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return rows.mapInArrow(process_partition, schema)


def _hash_shingles(texts: list[bytes], size: int) -> tuple[arrays.Words, np.ndarray]:
    """Return the words of the texts and a hash for every shingle of `size` consecutive words."""
    words = arrays.split_words(texts, arrays.SPLIT_AT_WHITE_SPACE)
    hashes = words.hashes()
    shingles = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for offset in range(size):
        shingles = shingles * arrays.SPREAD + hashes[offset : offset + len(shingles)]
    return words, arrays.mix64(shingles)


def _band_signatures(texts: list[bytes], matching: MatchConfig) -> Records:
    """Return each band's joined windows with their signature and first and last defining shingle."""
    words, shingles = _hash_shingles(texts, matching.shingle_words)
    n_hashes = matching.bands * matching.hashes_per_band
    min_length = matching.min_shingles
    multipliers = arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    trees = (
        cartesian_windows(shingles * multiplier, min_length)
        for multiplier in multipliers
    )
    bands = []
    for windows, *other_trees in batched(trees, matching.hashes_per_band):
        text_idx = np.searchsorted(words.offsets, windows.first, "right") - 1
        left = np.maximum(windows.left, words.offsets[text_idx])
        right = np.minimum(
            windows.right, words.offsets[text_idx + 1] - matching.shingle_words
        )
        in_bounds = (windows.first <= right) & (right - left + 1 >= min_length)
        windows = windows._replace(left=left, right=right).where(in_bounds)
        for nodes in other_trees:
            windows = join_windows(windows, nodes, min_length)
        bands.append((windows.signature, windows.first, windows.last))
    key, first, last = map(np.concatenate, zip(*bands))
    text_idx = np.searchsorted(words.offsets, first, "right") - 1
    offset = words.offsets[text_idx]
    return {
        "key": key,
        "text": text_idx,
        "first": first - offset,
        "last": last - offset,
    }


def _hash_min_length_runs(
    texts: list[bytes], stretches: pa.ListArray, matching: MatchConfig
) -> Records:
    """Hash each text's distinct minimum-length runs that overlap its ranges in `stretches`."""
    (words, shingles), min_length = (
        _hash_shingles(texts, matching.shingle_words),
        matching.min_shingles,
    )
    first, last = (column.to_numpy() for column in stretches.flatten().flatten())
    text_idx = np.repeat(np.arange(len(texts)), stretches.value_lengths().to_numpy())
    starts, ends = arrays.merge_ranges(
        words.offsets[text_idx] + (first - min_length + 1).clip(min=0),
        np.minimum(
            words.offsets[text_idx] + last,
            words.offsets[text_idx + 1] - matching.min_words,
        )
        + 1,
    )
    _, run_starts = arrays.expand_ranges(starts, ends - starts)
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)
    key = prefix_sums[run_starts + min_length] - prefix_sums[run_starts]
    text_idx = np.searchsorted(words.offsets, run_starts, "right") - 1
    _, unique_idx = np.unique(
        key + arrays.mix64(text_idx.view(np.uint64)), return_index=True
    )
    first = (run_starts - words.offsets[text_idx])[unique_idx]
    return dict(
        key=key[unique_idx],
        text=text_idx[unique_idx],
        first=first,
        last=first + min_length - 1,
    )


def _candidates(pairs: Records, margin: int, list_windows: bool = False) -> Records:
    """Merge pairs that are close in both documents into candidate ranges padded by `margin`."""
    order = np.lexsort(
        [pairs[n] for n in ("key", "last", "first", "source_doc_id", "doc_id")]
    )
    pairs = {name: values[order] for name, values in pairs.items()}
    shift = pairs["source_first"] - pairs["first"]
    is_group_start = arrays.changes(pairs["doc_id"]) | arrays.changes(
        pairs["source_doc_id"]
    )
    is_group_start[1:] |= (np.diff(pairs["first"]) > margin + 1) | (
        np.abs(np.diff(shift)) > margin
    )
    group_starts = np.flatnonzero(is_group_start)
    first, source_first = (
        np.minimum.reduceat(pairs[n], group_starts) for n in ("first", "source_first")
    )
    last, source_last = (
        np.maximum.reduceat(pairs[n], group_starts) for n in ("last", "source_last")
    )
    candidates = {
        "doc_id": pairs["doc_id"][group_starts],
        "first": first,
        "last": last,
        "start": (first - margin).clip(min=0),
        "end": last + margin + 1,
        "source_id": pairs["source_doc_id"][group_starts],
        "source_start": (source_first - margin).clip(min=0),
        "source_end": source_last + margin + 1,
    }
    if list_windows:
        names = ["key", "first", "last", "source_first", "source_last"]
        windows = pa.StructArray.from_arrays([pairs[name] for name in names], names)
        candidates["windows"] = pa.ListArray.from_arrays(
            np.append(group_starts, len(order)), windows
        )
    return candidates


def _extract_source_shingles(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the shingle hashes for each requested range of a source document."""
    for batch in batches:
        buffers = []
        for text, excerpts in zip(
            batch["text"].to_pylist(), batch["excerpts"].to_pylist()
        ):
            _, shingles = _hash_shingles([text], matching.shingle_words)
            buffers += [
                shingles[e["source_start"] : e["source_end"]].tobytes()
                for e in excerpts
            ]
        yield pa.record_batch(
            {
                "excerpt": batch["excerpts"].flatten(),
                "shingles": pa.array(buffers, pa.binary()),
            }
        )


def _verify(rows: Iterable[dict], matching: MatchConfig) -> Iterator[tuple]:
    """Verify each document's candidates and yield MATCHES rows."""
    for row in rows:
        _, shingles = _hash_shingles([row["text"]], matching.shingle_words)
        for candidate in row["todo"]:
            offset = candidate["start"]
            source_shingles = np.frombuffer(candidate["shingles"], np.uint64)
            query_shingles = shingles[offset : candidate["end"]]
            source_id = candidate["source_id"]
            for start, end, similarity in _find_similar_ranges(
                query_shingles, source_shingles, matching
            ):
                yield row["doc_id"], offset + start, offset + end, source_id, similarity


def _extract_window_contexts(
    rows: Iterable[dict], matching: MatchConfig
) -> Iterator[tuple]:
    """Yield a HOLDERS row for each window of each document, including its surrounding shingles."""
    for row in rows:
        _, shingles = _hash_shingles([row["text"]], matching.shingle_words)
        for window in row["windows"]:
            start = max(0, window["first"] - matching.margin)
            excerpt = shingles[start : window["last"] + matching.margin + 1]
            yield row["doc_id"], start, excerpt.tobytes(), *window.values()


def _search_tiles(rows: Iterable[dict], matching: MatchConfig) -> Iterator[tuple]:
    """Yield each query window, the position of its tile's earliest matching source, and the match.

    Most tiles are very small, so they are buffered until they fill a chunk and searched as a batch.
    """
    occurrences = []
    tile_sizes = []
    queries = defaultdict(list)
    buffer_size = 0
    for (key, _), tile in groupby(rows, itemgetter("key", "tile")):
        excerpt_indices = {}
        for doc_id, windows in groupby(tile, itemgetter("doc_id")):
            n_preceding = len(occurrences)
            for row in windows:
                excerpt_idx = excerpt_indices.setdefault(
                    row["shingles"], len(occurrences)
                )
                if excerpt_idx == len(occurrences):
                    excerpt = np.frombuffer(row["shingles"], np.uint64)
                    occurrences.append((excerpt, doc_id, [row["first"], row["last"]]))
                    buffer_size += len(excerpt)
                if row["asks"]:
                    first = row["first"] - row["start"]
                    last = row["last"] - row["start"]
                    queries[excerpt_idx, first, last, n_preceding].append(
                        (key, doc_id, row["start"])
                    )
                    buffer_size += 1
        tile_sizes.append(len(excerpt_indices))
        if buffer_size >= SHINGLES_PER_CHUNK:
            yield from _search_tile_batch(occurrences, tile_sizes, queries, matching)
            occurrences = []
            tile_sizes = []
            queries = defaultdict(list)
            buffer_size = 0
    yield from _search_tile_batch(occurrences, tile_sizes, queries, matching)


def _search_tile_batch(
    occurrences: list[tuple],
    tile_sizes: list[int],
    queries: dict[tuple, list],
    matching: MatchConfig,
) -> Iterator[tuple]:
    """Search one batch for `_search_tiles`; `tile_sizes` holds the occurrence count per tile."""
    if not queries:
        return
    excerpts, source_ids, positions = zip(*occurrences)
    index = ExcerptIndex(
        excerpts, matching.min_shingles, matching.similarity, tile_sizes
    )
    query_keys = list(queries)
    for query_idx, source_idx, start, end, similarity in index.earliest_matches(
        WindowQueries(*np.array(query_keys).T)
    ):
        _, first, last, _ = query_keys[query_idx]
        for key, doc_id, offset in queries[query_keys[query_idx]]:
            match = (
                doc_id,
                offset + start,
                offset + end,
                source_ids[source_idx],
                similarity,
            )
            yield key, offset + first, offset + last, positions[source_idx], *match


def _remove_passages(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Remove the duplicate passages from each document's text."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, passages = row["text"], []
            if row["matches"] or row["original_id"] is not None:
                passages = _select_passages(
                    text, row["original_id"], row["matches"] or [], matching
                )
            deduplicated_text = text
            if passages:
                starts, ends, *_ = zip(*passages)
                deduplicated_text = arrays.remove_ranges(
                    text, *arrays.merge_ranges(starts, ends)
                )
            rows.append(
                dict(
                    zip(
                        layout.names,
                        (row["doc_id"], len(text), passages, deduplicated_text),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(rows, layout)


def _select_passages(
    text: bytes, original_id: int | None, matches: list[dict], matching: MatchConfig
) -> list[tuple[int, int, int, float]]:
    """Return sorted passages, dropping any contained in one from the same or an earlier source."""
    words, shingles = _hash_shingles([text], matching.shingle_words)
    ranges = [tuple(match.values()) for match in matches]
    if original_id is not None and len(shingles) >= matching.min_shingles:
        ranges.append((0, len(shingles), original_id, 1.0))
    passages, max_end, max_end_source_id = [], 0, 0
    for start, end, source_id, similarity in sorted(
        ranges, key=lambda p: (p[0], -p[1], p[2], -p[3])
    ):
        if end > max_end or source_id < max_end_source_id:
            last_word = end + matching.shingle_words - 2
            byte_range = (
                words.starts[start] - words.origins[0],
                words.ends[last_word] - words.origins[0],
            )
            passages.append((*byte_range, source_id, similarity))
        if end > max_end:
            max_end, max_end_source_id = end, source_id
    return passages


def _find_similar_ranges(
    query_shingles: np.ndarray, source_shingles: np.ndarray, matching: MatchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, similarity) for query ranges that are near duplicates of a source range.

    Each range starts and ends on a shared shingle. If it is below the similarity threshold, or has
    a gap long enough to be a separate passage, it is split at the largest gap in the alignment.
    """
    unique_shingles, first_positions = np.unique(source_shingles, return_index=True)
    lookup_idx = np.searchsorted(unique_shingles, query_shingles).clip(
        max=len(unique_shingles) - 1
    )
    query_pos = np.flatnonzero(unique_shingles[lookup_idx] == query_shingles)
    if len(query_pos) < matching.similarity * matching.min_shingles:
        return
    source_pos = first_positions[lookup_idx[query_pos]]
    # If a shingle occurs more than once in the source, prefer the occurrence at the median offset.
    aligned_pos = (
        query_pos + np.sort(source_pos - query_pos)[len(query_pos) // 2]
    ).clip(0, len(source_shingles) - 1)
    source_pos = np.where(
        source_shingles[aligned_pos] == query_shingles[query_pos],
        aligned_pos,
        source_pos,
    )
    query_gaps = np.diff(query_pos)
    alignment_gaps = np.maximum(query_gaps, np.abs(np.diff(source_pos)))
    stack = [(0, len(query_pos) - 1)]
    while stack:
        first, last = stack.pop()
        start = query_pos[first]
        end = query_pos[last] + 1
        matched_pos = source_pos[first : last + 1]
        if end - start < matching.min_shingles:
            continue
        gaps = query_gaps[first:last]
        if gaps.max(initial=0) <= matching.min_shingles:
            a = set(query_shingles[start:end].tolist())
            b = set(source_shingles[matched_pos.min() : matched_pos.max() + 1].tolist())
            if (similarity := len(a & b) / len(a | b)) >= matching.similarity:
                yield start, end, similarity
                continue
            gaps = alignment_gaps[first:last]
        max_gap_indices = np.flatnonzero(gaps == gaps.max())
        split_idx = first + max_gap_indices[len(max_gap_indices) // 2]
        stack += [(first, split_idx), (split_idx + 1, last)]
