"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes exactly if every two neighbours in it would stay
apart on their own. So of all tokens that end a prefix, just one fits the last token of the prefix
before it. A table of these last tokens holds the encoding of every prefix. Appending bytes only
extends the table, and an edit leaves it valid up to the first changed byte.
"""

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from uptake.llm.arrays import changes, sizes_to_offsets, iter_text_groups
from uptake.llm.splitting import compile_split_pattern
from uptake.llm.vocabulary import Vocabulary

PAIR_CACHE_SIZE = 2**17
BYTES_AT_ONCE, IDS_AT_ONCE = 2**22, 2**17
# Fewer pieces than this are extended one by one, which is then cheaper than a step on arrays.
LOCKSTEP_PIECES = 64


class Encoder:
    """Encodes with a vocabulary inside one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reach = max(vocabulary.sizes)
        self.split = compile_split_pattern().findall
        self.fits = lru_cache(PAIR_CACHE_SIZE)(vocabulary.stay_apart)
        self.moves = pd.Index(np.fromiter(vocabulary.moves, np.int64))
        self.targets = np.fromiter(vocabulary.moves.values(), np.int64)
        self.fallback = np.array(vocabulary.fallback)
        self.longest = np.array(vocabulary.longest)
        self.shorter = np.array(vocabulary.shorter)
        self.sizes = np.array(vocabulary.sizes)

    def pieces(self, text: bytes) -> list[bytes]:
        """The matches of the split pattern. Bytes that are not UTF-8 count as symbols."""
        found = self.split(text.decode("utf-8", "surrogateescape"))
        return [piece.encode("utf-8", "surrogateescape") for piece in found]

    def extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Complete the table of a piece, given the entries of its first bytes, and return it."""
        known = len(last_tokens)
        state = 0
        words = self.vocabulary
        for end in range(max(0, known - self.reach), len(piece)):
            while (move := state * 256 + piece[end]) not in words.moves:
                state = words.fallback[state]
            state = words.moves[move]
            if end >= known:
                token = words.longest[state]
                while (size := words.sizes[token]) <= end:
                    if self.fits(last_tokens[end - size], token):
                        break
                    token = words.shorter[token]
                last_tokens.append(token)
        return last_tokens

    def encode_piece(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        """The ids of a piece, read backwards from its table. A whole token stands for itself."""
        if piece in self.vocabulary.ranks:
            return [self.vocabulary.ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= self.vocabulary.sizes[token]
        return ids[::-1]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """The ids of many texts. Each distinct word is split once, and each piece encoded once."""
        words, first_words = _split_at_word_boundaries(texts)
        words = words.dictionary_encode()
        split = pa.array(
            map(self.pieces, words.dictionary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        pieces = split.values.dictionary_encode()
        order = pc.sort_indices(pieces.dictionary).to_numpy()
        ids = self._encode_sorted(pieces.dictionary.take(order)).take(np.argsort(order))
        by_word = _concat_lists(ids.take(pieces.indices), split.offsets)
        return _concat_lists(by_word.take(words.indices), first_words)

    def _encode_sorted(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """`extend` and `encode_piece` for all pieces in step, once for each distinct prefix."""
        spelled = pieces.to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(spelled), np.uint8)
        origins = sizes_to_offsets([*map(len, spelled)])
        table = np.zeros(len(data), np.int32)
        active, known = np.arange(len(spelled)), 0
        prefixes = np.zeros_like(active)
        states = np.zeros(1, np.int64)
        while len(active) >= LOCKSTEP_PIECES:
            ends = origins[active] + known
            opens = changes(prefixes * 256 + data[ends])
            states = self._advance(states[prefixes[opens]], data[ends[opens]])
            prefixes, known = np.cumsum(opens) - 1, known + 1
            table[ends] = self._last_tokens(states, table, ends[opens], known)[prefixes]
            goes_on = ends + 1 < origins[active + 1]
            active = active[goes_on]
            prefixes = prefixes[goes_on]
        for index in active:
            own = table[origins[index] : origins[index + 1]]
            own[:] = self.extend(own[:known].tolist(), spelled[index])

        whole = np.array(
            [self.vocabulary.ranks.get(piece, -1) for piece in spelled], np.int32
        )
        table[origins[1:][whole >= 0] - 1] = whole[whole >= 0]
        is_used = np.zeros(len(data), bool)
        starts = origins[:-1]
        ends = origins[1:] - 1
        while len(ends):
            is_used[ends] = True
            ends = ends - self.sizes[table[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_used)[origins], table[is_used]
        )

    def _advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        waiting = np.arange(len(states))
        while len(waiting):
            now = states[waiting]
            move = self.moves.get_indexer(now * 256 + data[waiting])
            states[waiting] = np.where(
                move >= 0, self.targets[move], self.fallback[now]
            )
            waiting = waiting[move < 0]
        return states

    def _last_tokens(
        self, states: np.ndarray, table: np.ndarray, ends: np.ndarray, length: int
    ) -> np.ndarray:
        tokens = self.longest[states]
        unsure = np.flatnonzero(self.sizes[tokens] < length)
        while len(unsure):
            before = table[ends[unsure] - self.sizes[tokens[unsure]]].astype(np.int64)
            which, pairs = pd.factorize(before * len(self.sizes) + tokens[unsure])
            lefts, rights = (
                part.tolist() for part in np.divmod(pairs, len(self.sizes))
            )
            unsure = unsure[~np.fromiter(map(self.fits, lefts, rights), bool)[which]]
            tokens[unsure] = self.shorter[tokens[unsure]]
        return tokens


class IncrementalEncoding:
    """A text that keeps its tables, so that appends and edits encode only what is near them."""

    def __init__(self, encoder: Encoder, text: bytes = b""):
        self.encoder = encoder
        self.pieces: list[bytes] = []
        self.tables: list[list[int]] = []
        self.size = 0
        self.append(text)

    def ids(self) -> list[int]:
        """The ids of the text as it is now."""
        encoded = map(self.encoder.encode_piece, self.pieces, self.tables)
        return [token for ids in encoded for token in ids]

    def append(self, text: bytes) -> None:
        """Add bytes at the end."""
        self.replace(self.size, self.size, text)

    def replace(self, start: int, end: int, text: bytes) -> None:
        """Put bytes in place of a range, splitting anew between the word borders around it."""
        if not 0 <= start <= end <= self.size:
            raise ValueError(
                f"the range {start} to {end} is not within {self.size} bytes"
            )
        first = last = len(self.pieces)
        origin = self.size
        while first and not (origin < start and self._opens_word(first)):
            if origin > end and self._opens_word(first):
                last = first
            first -= 1
            origin -= len(self.pieces[first])
        old = b"".join(self.pieces[first:last])
        pieces = self.encoder.pieces(old[: start - origin] + text + old[end - origin :])
        before = zip(pieces, self.pieces[first:last], self.tables[first:last])
        tables = [
            table[: len(commonprefix([new, piece]))] for new, piece, table in before
        ]
        tables += [[] for _ in pieces[len(tables) :]]
        self.pieces[first:last] = pieces
        self.tables[first:last] = map(self.encoder.extend, tables, pieces)
        self.size += len(text) - (end - start)

    def _opens_word(self, index: int) -> bool:
        pieces = self.pieces
        return index < len(pieces) and _is_word_boundary(
            pieces[index - 1][-1], pieces[index][0]
        )


def _is_word_boundary(before, after):
    """Whether a space follows a visible ASCII character, which always ends a piece."""
    return (after == ord(" ")) & (before > ord(" ")) & (before <= ord("~"))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of a text, given as a string or as bytes.

    Null and empty texts have no ids, texts of any length are encoded whole, and no text is read as
    a special token. A row's ids depend on its own text alone, so nothing is shuffled.
    """
    encoders: list[Encoder] = []

    @arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        groups = iter_text_groups(texts, BYTES_AT_ONCE)
        return pa.concat_arrays([encoders[0].encode(group) for _, group in groups])

    return token_ids(coalesce(text.cast("binary"), lit(b"")))


def append(ids: Column, text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of an encoded text with more text at its end. Only its last word is encoded again."""
    return edit_encoded_text(ids, lit(None), lit(None), text, vocabulary)


def edit_encoded_text(
    ids: Column, start: Column, end: Column, text: Column, vocabulary: Vocabulary
) -> Column:
    """The ids of an encoded text with `text` in place of its bytes from `start` up to `end`.

    Only the words around the range are encoded again, yet for ids that came from `encode` the
    result is the encoding of the whole new text. A null text is empty, and a null bound is the end.
    The result is null if the ids are null or unknown, or if the range is not within their bytes.
    """
    encoders: list[Encoder] = []

    @arrow_udf("array<int>")
    def edited(
        lists: pa.Array, starts: pa.Array, ends: pa.Array, texts: pa.Array
    ) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        rows = zip(lists, starts.to_pylist(), ends.to_pylist(), texts.to_pylist())
        splices = [
            _compute_splice(encoders[0], own.values, *change) for own, *change in rows
        ]
        words = pa.array(
            [splice.words if splice else b"" for splice in splices], pa.binary()
        )
        groups = iter_text_groups(words, BYTES_AT_ONCE)
        middles = (
            new.values for _, group in groups for new in encoders[0].encode(group)
        )
        joined = [
            np.concatenate([splice.before, middle, splice.after]) if splice else None
            for splice, middle in zip(splices, middles)
        ]
        return pa.array(joined, pa.list_(pa.int32()))

    new = coalesce(text.cast("binary"), lit(b""))
    return edited(ids.cast("array<int>"), start.cast("long"), end.cast("long"), new)


class _Splice(NamedTuple):
    """The changed words of a text, and the ids on either side of them that stay."""

    before: np.ndarray
    words: bytes
    after: np.ndarray


def _compute_splice(
    encoder: Encoder,
    listed: pa.Array | None,
    start: int | None,
    end: int | None,
    text: bytes,
) -> _Splice | None:
    """Cut ids at the nearest word borders that an edit leaves alone; None if it cannot apply."""
    if listed is None or listed.null_count:
        return None
    ids = listed.to_numpy()
    tokens = encoder.vocabulary.tokens
    if np.any((ids < 0) | (ids >= len(tokens))) or not encoder.sizes[ids].all():
        return None
    offsets = sizes_to_offsets(encoder.sizes[ids])
    start, end = (offsets[-1] if bound is None else bound for bound in (start, end))
    if not 0 <= start <= end <= offsets[-1]:
        return None

    def continues_word(at: int) -> bool:
        return 0 < at < len(ids) and not _is_word_boundary(
            tokens[ids[at - 1]][-1], tokens[ids[at]][0]
        )

    first = max(np.searchsorted(offsets, start) - 1, 0)
    last = min(np.searchsorted(offsets, end, "right"), len(ids))
    while continues_word(first):
        first -= 1
    while continues_word(last):
        last += 1
    old = b"".join(tokens[token] for token in ids[first:last])
    origin = offsets[first]
    return _Splice(
        ids[:first], old[: start - origin] + text + old[end - origin :], ids[last:]
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of ids stands for; null if it is null or has an unknown id."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_lookup_and_join(lists, tokens, b"")))

    return decoded(ids)


def with_digests(ids: Column, vocabulary: Vocabulary) -> Column:
    """A struct of the `ids` from `encode` with what it takes to check them.

    That is `n_tokens`, and the SHA-256 of the ids as decimals joined by commas and of the bytes
    that they decode to. Applied straight to `encode`, it runs in the same Python process.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())
    decimals = pa.array([b"%d" % rank for rank in range(len(tokens))])

    def digests(groups: Iterator[pa.BinaryArray]) -> pa.Array:
        return pa.array(
            sha256(text).hexdigest() for group in groups for text in group.to_pylist()
        )

    @arrow_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    )
    def described(lists: pa.Array) -> pa.Array:
        columns = {
            "n_tokens": lists.value_lengths().cast(pa.int64()),
            "ids_sha256": digests(_lookup_and_join(lists, decimals, b",")),
            "decoded_sha256": digests(_lookup_and_join(lists, tokens, b"")),
            "ids": lists,
        }
        return pa.record_batch(columns).to_struct_array()

    return described(ids)


def _lookup_and_join(
    lists: pa.ListArray, table: pa.Array, separator: bytes
) -> Iterator[pa.BinaryArray]:
    """Look up the ids of each list in a table and join what is found, a few lists at a time."""
    cuts = np.flatnonzero(changes(lists.offsets.to_numpy()[:-1] // IDS_AT_ONCE))
    for first, end in pairwise([*cuts, len(lists)]):
        some = lists[first:end]
        ids = some.flatten().fill_null(-1).to_numpy()
        found = table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(table))))
        offsets = sizes_to_offsets(some.value_lengths().fill_null(0).to_numpy())
        nested = pa.ListArray.from_arrays(offsets, found, mask=some.is_null())
        yield pc.binary_join(nested, pa.scalar(separator))


def _split_at_word_boundaries(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The texts as words that can be encoded apart, and the index of each text's first word."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    origins = sizes_to_offsets(list(map(len, texts)))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _is_word_boundary(data[:-1], data[1:])
    is_cut[origins] = True
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
    return words, np.searchsorted(cuts, origins)


def _concat_lists(lists: pa.ListArray, firsts: np.ndarray | pa.Array) -> pa.ListArray:
    """Join the lists from each of the given indexes up to the next."""
    return pa.ListArray.from_arrays(lists.offsets.take(firsts), lists.values)
