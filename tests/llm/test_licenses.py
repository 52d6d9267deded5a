"""Tests for the license scan, using a naive base-phrase search and the notice templates."""

import re

import pytest

from tests.llm.support import make_documents, generate_text, load_sample_texts
from tests.support import sort_rows, physical_plan, collect_rows
from uptake.llm import queries
from uptake.llm.license_templates import BASE_PHRASES, NOTICES
from uptake.llm.licenses import LicenseIndex, scan_licenses

BASE_COLUMNS = "doc_id n_words n_base first_word last_word base_labels".split()
INDEX = LicenseIndex()


def reference_license_scan(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for phrase_words in [phrase.encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_word = min(starts, default=None)
    last_word = max(starts, default=None)
    return doc_id, len(words), len(matches), first_word, last_word, labels


def labels_and_score(text):
    [(*_, labels, score)] = INDEX.findings([text.encode()])
    return labels, score


@pytest.mark.parametrize(("label", "notice"), NOTICES)
def test_detects_notice_embedded_in_text(label, notice):
    labels, score = labels_and_score(
        f"{generate_text(1, 9)}\n# {notice.upper()} {generate_text(2, 9)}"
    )
    assert label in labels.split(",") and score == 1


def test_fuzzy_notice_match_requires_exact_key_phrases():
    notice = "Redistribution and use in source and binary forms, with or without any modification,"
    labels, score = labels_and_score(
        f"{notice} are allowed provided that the following conditions"
    )
    assert labels == "bsd" and 0.8 <= score < 1
    assert labels_and_score(
        "Licensed under the Apache helicopter License, Version 2.0"
    ) == ("", 0)
    assert labels_and_score("License MIT the under") == ("", 0)


def test_matches_reference_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        "cc",
        "by",
        "CC-BY cc_by,cc\nby",
        "écc by",
        "cc byé",
        "general public",
    ]
    texts += [
        f"{generate_text(3, 40_000)} all rights reserved",
        "all all rights rights reserved",
        "x" * 99,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "General Public License")]
    result = scan_licenses(make_documents(spark, rows))
    assert collect_rows(result, *BASE_COLUMNS) == sort_rows(
        reference_license_scan(*row) for row in rows
    )
    assert "Exchange" not in physical_plan(result)
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_matches_reference_on_sample_documents(spark, data_dir):
    result = queries.license_scan(spark, data_dir).toArrow()
    texts = load_sample_texts(data_dir)
    assert collect_rows(result, *BASE_COLUMNS) == sort_rows(
        reference_license_scan(*row) for row in texts.items()
    )
    for doc_id, labels in collect_rows(result, "doc_id", "labels"):
        assert ("mit" in labels.split(",")) == (
            "under the mit license" in texts[doc_id].lower()
        )
