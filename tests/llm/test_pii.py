"""Tests for detecting and redacting PII and the terms that disclose it. All addresses, numbers and names are fake."""

import hashlib
import math
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import pii, queries
from leadloom.llm.mentions import (
    MentionFinder,
    mask_mentions,
    build_prefilter_pattern,
    iter_word_spans,
)
from leadloom.llm.pii import (
    RedactionPolicy,
    compute_disclosure_scores,
    find_spans,
    sanitise,
)
from leadloom.llm.words import PUNCTUATION
from leadloom.session import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

FRAGMENTS = [
    *"0.- +(@a_é",
    "0000",
    "18",
    "255",
    "256",
    "1.2.",
    "+1",
    "@b.c",
    "4242 4242",
]


def is_valid_match(kind, matched_text):
    digits = [int(char) for char in matched_text if char.isdigit()]
    luhn = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def collect_disclosures(docs, entity_text, policy=RedactionPolicy()):
    return collect_by_key(
        compute_disclosure_scores(docs, entity_text, policy), "term", "disclosure"
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
@settings(max_examples=2000, deadline=None)
def test_mentions_match_reference_patterns_and_pass_prefilter(text):
    assert [
        mention[:3] for mention in MentionFinder(()).mentions(text)
    ] == reference_spans(text)
    assert re.search(build_prefilter_pattern(()), text) or not reference_spans(text)
    masked_offsets = {
        offset
        for _, start, end in reference_spans(text)
        for offset in range(start, end)
    }
    expected = "".join(
        " " if offset in masked_offsets else char for offset, char in enumerate(text)
    )
    assert mask_mentions(text, MentionFinder(()).mentions(text)) == expected


def test_pathological_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1",
        "1" * 300_000 + ".1.1.1",
        "+1" + " " * 300_000,
    ):
        assert list(MentionFinder(()).mentions(text)) == []
        assert len(list(iter_word_spans(text))) == 1
    assert time.process_time() - start_time < 5


def test_disclosing_terms_are_generalised_or_redacted(spark):
    pii_texts = [
        "the Zorblat surgeon, ann@x.example",
        "ANN@x.example is the surgeon of Zorblat!",
        "once bo@x.example the",
    ]
    docs = make_documents(spark, [*pii_texts, *["the surface"] * 13])
    unsmoothed = RedactionPolicy(smoothing=0)
    assert collect_disclosures(docs, "ann@x.example", unsmoothed) == pytest.approx(
        {
            "zorblat": 1,
            "zor…": 1,
            "surgeon": 1,
            "sur…": math.log(16 / 15) / math.log(8),
            "the": 0,
            "the…": 0,
        }
        | dict.fromkeys(["is", "is…", "of", "of…"], 1)
    )
    assert collect_disclosures(docs, "bo@x.example", unsmoothed) == pytest.approx(
        {"once": 1, "onc…": 1, "the": 0, "the…": 0}
    )
    with pytest.raises(ValueError, match="protects"):
        compute_disclosure_scores(docs, "surgeon")
    assert list(
        collect_by_key(sanitise(docs).orderBy("doc_id"), "doc_id", "text").values()
    ) == [
        "the [REDACTED] sur…, [EMAIL]",
        "[EMAIL] is the sur… of [REDACTED]!",
        "once [EMAIL] the",
        *["the surface"] * 13,
    ]


def test_sanitises_terms_that_disclose_single_document_entity(spark):
    docs = make_documents(
        spark, ["the surgeon Zorblat, ann@x.example", *["the surface"] * 99]
    )
    assert (
        collect_by_key(sanitise(docs), "doc_id", "text")[0]
        == "the sur… [REDACTED], [EMAIL]"
    )


def test_terms_are_split_at_mention_boundaries(spark):
    docs = make_documents(spark, ["Zorblatt<z@host.example>the", *["the"] * 99])
    assert (
        collect_by_key(sanitise(docs), "doc_id", "text")[0] == "[REDACTED]<[EMAIL]>the"
    )


@pytest.mark.parametrize("mentioned_elsewhere", [False, True])
def test_cooccurrence_rows_scale_linearly_with_address_list_length(
    spark, monkeypatch, mentioned_elsewhere
):
    row_counts = {}

    def materialize_and_count(df, label):
        materialized = materialize(df, label)
        row_counts[label] = materialized.count()
        return materialized

    monkeypatch.setattr(pii, "materialize", materialize_and_count)
    addresses = [f"user{i}@x.example" for i in range(20_000)]
    listing = "\n".join(f"Name{i} {address}" for i, address in enumerate(addresses))
    docs = make_documents(
        spark, [listing, *(addresses if mentioned_elsewhere else []), *["the"] * 99]
    )
    masked = sanitise(docs).filter("doc_id = 0")
    assert collect_by_key(masked, "doc_id", "text") == {
        0: "\n".join(["[REDACTED] [EMAIL]"] * len(addresses))
    }
    assert row_counts["co-occurrences"] <= 2 * len(addresses)


def test_smoothing_lowers_disclosure_score_of_rare_terms(spark):
    docs = make_documents(
        spark,
        ["once often ann@x.example", *["often ann@x.example"] * 3, *["filler"] * 12],
    )
    scores = collect_disclosures(docs, "ann@x.example")
    assert [scores["once"], scores["often"]] == pytest.approx(
        [math.log(3, 4), math.log(11 / 3, 4)]
    )


def test_redacts_every_occurrence_of_disclosing_term_regardless_of_distance(spark):
    gap = " the" * 500
    texts = [f"ann@x.example Zorblat{gap} (zorblat)", f"Quindle{gap} bo@x.example"]
    masked = collect_by_key(
        sanitise(make_documents(spark, [*texts * 2, *["the"] * 96])), "doc_id", "text"
    )
    expected = [f"[EMAIL] [REDACTED]{gap} ([REDACTED])", f"[REDACTED]{gap} [EMAIL]"]
    assert [masked[doc_id] for doc_id in range(4)] == expected * 2


def test_redacts_term_only_in_documents_with_the_entity_it_discloses(spark):
    texts = [
        "Zorblat ann@x.example bo@x.example",
        "Zorblat cy@x.example",
        *["Zorblat ann@x.example"] * 20,
    ]
    masked = collect_by_key(
        sanitise(make_documents(spark, [*texts, *["the"] * 78])), "doc_id", "text"
    )
    assert [masked[0], masked[1]] == ["[REDACTED] [EMAIL] [EMAIL]", "Zorblat [EMAIL]"]


def test_policy_configures_names_threshold_and_smoothing(spark):
    docs = make_documents(
        spark,
        ["far near Ann Lée", "far near ANN LÉE", "near Ann Léeway", *["filler"] * 13],
    )
    for threshold, expected in (
        (0.9, "[REDACTED] near [NAME]"),
        (0.8, "[REDACTED] [REDACTED] [NAME]"),
    ):
        policy = RedactionPolicy(("ann lée",), threshold, smoothing=0)
        texts = collect_by_key(sanitise(docs, policy), "doc_id", "text")
        assert [texts[doc_id] for doc_id in range(3)] == [
            expected,
            expected,
            "near Ann Léeway",
        ]


def test_masks_edge_case_rows_and_preserves_columns(spark):
    pii_cases = [
        (20, "👍 +4242 4242 4242 ok", "👍 [PHONE] ok"),
        (21, LONG_TEXT + " 10.0.0.255", LONG_TEXT + " [IP]"),
        *[(22, "a@b.example", "[EMAIL]")] * 2,
        (22, "4242-4242-4242-4242, 4242-4242-4242-4241", "[CARD], 4242-4242-4242-4241"),
        (None, "1.2.3.256 c@d.example", "1.2.3.256 [EMAIL]"),
    ]
    docs, expected = (
        with_conflicting_columns(
            make_documents(
                spark,
                [*EDGE_CASE_TEXTS, *((row[0], row[text_index]) for row in pii_cases)],
            )
        )
        for text_index in (1, 2)
    )
    assert collect_sorted_tuples(sanitise(docs)) == collect_sorted_tuples(expected)
    spans = records(find_spans(docs))
    assert len(spans) == docs.count() and sum(
        row["spans"] == [] for row in spans
    ) == len(EDGE_CASE_TEXTS)
    [overlapping] = (row["spans"] for row in spans if row["doc_id"] == 20)
    assert [(span["kind"], span["start"], span["end"]) for span in overlapping] == [
        ("phone", 2, 17),
        ("card", 3, 17),
    ]


def test_entity_in_every_document_has_no_disclosing_terms_and_empty_input_returns_no_rows(
    spark,
):
    assert (
        collect_sorted_tuples(
            sanitise(make_documents(spark, ["ask a@b.example"] * 2)).select("text")
        )
        == [("ask [EMAIL]",)] * 2
    )
    assert (
        sanitise(make_documents(spark, [])).collect()
        == find_spans(make_documents(spark, [])).collect()
        == []
    )


def test_sample_corpus_spans_match_reference(spark, data_dir, sample_texts):
    rows = records(queries.personal_data(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    for row in rows:
        expected = sorted(
            reference_spans(sample_texts[row["doc_id"]]), key=lambda span: span[1]
        )
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row["spans"].split(",") if not span.startswith("term")
            )
            == serialized
        )
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_PATTERNS
        )


def test_sample_corpus_term_spans_match_brute_force_cooccurrence_counts(
    spark, data_dir, sample_texts
):
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    docs_with_mentions = {}
    for doc_id, text in sample_texts.items():
        mentions, masked_text = list(MentionFinder(()).mentions(text)), text
        for _, start, end, _ in mentions:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        words = {
            match: match[0].strip(PUNCTUATION)
            for match in re.finditer(r"\S+", masked_text, re.ASCII)
        }
        term_counts.update({word.lower() for word in words.values()})
        if mentions:
            candidates = {match: word for match, word in words.items() if word}
            entities = {mention.entity for mention in mentions}
            entity_counts.update(entities)
            pair_counts.update(
                {
                    (entity, word.lower())
                    for entity in entities
                    for word in candidates.values()
                }
            )
            docs_with_mentions[doc_id] = entities, candidates

    def discloses_entity(term, entity):
        prior = entity_counts[entity] / len(sample_texts)
        posterior = (pair_counts[entity, term] + prior / 2) / (
            term_counts[term] + 1 / 2
        )
        return math.log(posterior / prior) >= -0.9 * math.log(prior)

    expected = [
        (
            doc_id,
            f"term:{(start := match.start() + match[0].index(word))}:{start + len(word)}",
        )
        for doc_id, (entities, candidates) in docs_with_mentions.items()
        for match, word in candidates.items()
        if any(discloses_entity(word.lower(), entity) for entity in entities)
    ]
    rows = records(queries.personal_data(spark, data_dir))
    actual = [
        (row["doc_id"], span)
        for row in rows
        for span in row["spans"].split(",")
        if span.startswith("term")
    ]
    assert expected and sorted(actual) == sorted(expected)
