"""Tests for prefix-table BPE encoding, using tiktoken as the reference."""

import hashlib
import os
import random
import sys
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents, generate_text, load_sample_texts
from tests.support import evaluate, physical_plan, collect_rows, table
from uptake.llm import bpe, queries
from uptake.llm.splitting import SPLIT_PATTERN, compile_split_pattern
from uptake.llm.vocabulary import Vocabulary

TEXT_FRAGMENTS = [*" \n\x1c\xa0'aé字🙂1=", "  ", "\r\n", "ll", "'s", "the"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


@settings(deadline=None)
@given(edits=st.lists(st.tuples(st.integers(0, 60), st.integers(0, 5), TEXTS)))
def test_incremental_appends_and_edits_match_tiktoken(encoder, library, edits):
    encoding, text = bpe.IncrementalEncoding(encoder), ""
    for start, size, new_text in edits:
        encoding.replace(
            *(len(text[:end].encode()) for end in (start, start + size)),
            new_text.encode(),
        )
        text = text[:start] + new_text + text[start + size :]
        assert encoding.ids() == library(text)


def test_edit_reuses_prefix_tables_of_unchanged_words(encoder):
    encoding = bpe.IncrementalEncoding(encoder, b"one two three four five")
    old_tables = list(encoding.tables)
    encoding.replace(10, 11, b"R")
    assert [old is new for old, new in zip(old_tables, encoding.tables)] == [
        True,
        True,
        False,
        True,
        True,
    ]


def test_editing_token_id_column_matches_reencoding(spark, vocabulary, library):
    rng, rows, expected = random.Random(2), [], []
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    for text in [*texts, generate_text(1, 30_000)]:
        start, end = sorted(rng.randint(0, len(text)) for _ in range(2))
        new_text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))
        rows.append(
            (
                library(text),
                len(text[:start].encode()),
                len(text[:end].encode()),
                new_text,
            )
        )
        expected.append(
            (library(text[:start] + new_text + text[end:]), library(text + new_text))
        )
    edits = table(
        spark, "ids array<int>, start int, end int, new string", rows
    ).coalesce(1)
    edited_ids = bpe.edit_encoded_text(
        edits.ids, edits.start, edits.end, edits.new, vocabulary
    )
    assert (
        edits.select(edited_ids, bpe.append(edits.ids, edits.new, vocabulary)).collect()
        == expected
    )


def test_edit_handles_edge_cases_and_preserves_distant_tokens(
    spark, vocabulary, library
):
    letter_ids = library("o") + library("n") + library("e")
    word_ids = library("one")
    cases = [
        (
            (letter_ids + library(" two three"), 9, 10, "H"),
            letter_ids + library(" two tHree"),
        ),
        ((word_ids, 1, None, None), library("o")),
        (([], None, None, None), []),
        *(((ids, 0, 0, "x"), None) for ids in (None, [None], [-1], [10**6])),
        *(((word_ids, *bounds, "x"), None) for bounds in ((-1, 0), (2, 1), (0, 4))),
    ]
    rows, expected = zip(*cases)
    edits = table(
        spark, "ids array<int>, start int, end int, new string", rows
    ).coalesce(1)
    result = edits.select(
        bpe.edit_encoded_text(edits.ids, edits.start, edits.end, edits.new, vocabulary)
    )
    assert tuple(row[0] for row in result.collect()) == expected


def test_batch_encoding_matches_tiktoken_for_short_and_long_pieces(encoder, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    texts += [
        fragment * count for fragment in TEXT_FRAGMENTS for count in (7, 33, 34, 500)
    ]
    assert encoder.encode([t.encode() for t in texts]).to_pylist() == list(
        map(library, texts)
    )


@pytest.mark.parametrize(
    ("category", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(category, member):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    encode_matches = make_tiktoken_encoder(
        {bytes([byte]): byte for byte in range(256)}, category
    )
    match_first_piece = compile_split_pattern().match
    class_members = [
        char for char in characters if match_first_piece(member + char).end() == 2
    ]
    assert set(class_members) == set(bytes(encode_matches(characters)).decode())


def test_characters_added_after_unicode_16_are_treated_as_symbols(encoder, library):
    texts = [
        f"a{char}'s 1{char}2 {char}." for char in "\u088f\ua7ce\U00011de0\U000323b0"
    ]
    assert encoder.encode([t.encode() for t in texts]).to_pylist() == list(
        map(library, texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": 256,
        b"xyz": 257,
        b"abab": 258,
    }
    encoder = bpe.Encoder(Vocabulary(ranks))
    text = "xyz,xyzab ababab"
    assert encoder.encode([text.encode()]).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_invalid_utf8_round_trips(encoder, vocabulary):
    [ids] = encoder.encode([b"a\xff\xc3 \xe5\xad"]).to_pylist()
    assert (
        b"".join(vocabulary.tokens[token_id] for token_id in ids)
        == b"a\xff\xc3 \xe5\xad"
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        (0, None),
        (1, ""),
        *[(2, "<|endoftext|>")] * 2,
        (None, generate_text(1, 30_000)),
    ]
    encoded = queries.tokenize_documents(make_documents(spark, rows))
    result = encoded.select("doc_id", "ids", bpe.decode(encoded.ids, vocabulary))
    assert result.collect() == [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    plan = physical_plan(encoded)
    assert (
        "Exchange" not in plan
        and plan.count("EvalPython") == plan.count("token_ids(") == 1
    )
    assert queries.tokenize_documents(make_documents(spark, [])).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64, 65], [64, None], [-1], [10**6]]
    decoded = evaluate(
        spark, lambda ids: bpe.decode(ids, vocabulary), id_lists, "array<int>"
    )
    assert decoded == [None, b"", b"ab", None, None, None]


def test_matches_tiktoken_on_sample_documents(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids := library(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in sorted(load_sample_texts(data_dir).items())
    ]
