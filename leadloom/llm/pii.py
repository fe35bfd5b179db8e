"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016).

The protected entities are email and IP addresses, card and phone numbers, and caller-supplied names.
Masking an entity is not enough if it can be inferred from another term in the text. An entity c has
information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)).
Here p(c), p(t) and p(c, t) are the fractions of documents that contain c, t and both, anywhere in their
text. A term whose disclosure score PMI / IC reaches the threshold is generalised to a short prefix (its
stem), or redacted if the stem still discloses too much. This applies to all occurrences of the term in
every document that mentions the entity.

Entity-term pairs have no minimum support. To down-weight sparse evidence, p(c | t) is smoothed by adding
a fractional pseudo-document that contains t, and contains c with its prior probability.

Most pairs need no co-occurrence count: their document frequencies alone show that either one shared
document reaches the threshold or no count can. Only the remaining pairs are enumerated, with entities
that occur in exactly the same documents grouped into one class. Counting shuffles 8-byte hashes after
map-side aggregation. Documents without a mention are never modified, and their text is not shuffled.

Null or empty text has no spans and is returned unchanged. Long texts are scanned in full. Every row is
treated as a document and produces a result, including duplicates and rows with a null id. Spans of
different kinds may overlap; all are reported, and they are merged when masking. An entity that appears
in every document discloses nothing. Other columns are ignored by `find_spans` and preserved by
`sanitise`. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leadloom.llm.mentions import (
    KINDS,
    TERM,
    MentionFinder,
    mask_mentions,
    build_prefilter_pattern,
    iter_word_spans,
)
from leadloom.llm.words import (
    ArrayFunction,
    Words,
    count_pairs,
    map_slices,
    map_texts,
    normalize_words,
    spark_hash_words,
    text_or_empty,
)
from leadloom.operators.relational import skew_join
from leadloom.session import materialize

# A term is generalised to its first STEM_LENGTH characters followed by an ellipsis.
STEM_LENGTH, ELLIPSIS = 3, "…"
REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, replacement: STRING>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control which entities are protected and how strictly.

    names: words and phrases to protect in addition to the built-in kinds, matched case-insensitively.
    threshold: terms that disclose at least this fraction of an entity's information content are replaced.
    smoothing: the pseudo-count, in documents, of the prior that a term and an entity are independent.
        With 0, a term that only occurs with an entity fully discloses it, regardless of corpus size.
    """

    names: tuple[str, ...] = ()
    threshold: float = 0.9
    smoothing: float = 0.5


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str


def find_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` to redact, as structs of `kind`, `start`, `end` and `replacement`.

    Spans are sorted by start offset, then in `KINDS` order. The end offset is exclusive.
    """
    clean_df, pii_df = _split_by_mentions(docs.select("doc_id", "text"), policy)
    spans_df = pii_df.select(
        "row.doc_id",
        _map_spans(policy.names, _SPANS_TYPE, lambda _, spans: spans).alias("spans"),
    )
    return spans_df.union(clean_df.select("doc_id", F.array().cast(_SPANS_TYPE)))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact every sensitive span in `text`. Entities are replaced with their kind, e.g. '[EMAIL]'."""
    clean_df, pii_df = _split_by_mentions(docs, policy)
    redacted_row = F.col("row").withField(
        "text", _map_spans(policy.names, "STRING", _replace_spans)
    )
    return clean_df.union(pii_df.select(redacted_row.alias("row")).select("row.*"))


def compute_disclosure_scores(
    docs: DataFrame, entity: str, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the `disclosure` score of each `term` or stem that co-occurs with `entity`, given as raw text."""
    mention = next(MentionFinder(policy.names).mentions(entity), None)
    if mention is None:
        raise ValueError("the entity is nothing that the policy protects")
    findings = _extract_entities_and_terms(docs, policy)
    entity_docs = findings.where(F.array_contains("entities", mention.entity))
    pair_counts = (
        entity_docs.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    term_stats = pair_counts.withColumn("term_hash", F.xxhash64("term")).join(
        _term_counts(docs, findings, policy), "term_hash"
    )
    disclosure = _disclosure_score(F.col("count"), docs.count(), policy).alias(
        "disclosure"
    )
    return term_stats.withColumn("with_entity", F.lit(entity_docs.count())).select(
        "term", disclosure
    )


def _split_by_mentions(
    docs: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into unchanged rows without mentions, and the rest as `row` structs with `revealing` term hashes."""
    findings = _extract_entities_and_terms(docs, policy)
    has_mentions = F.size("entities") > 0
    clean_df = docs.where(~_matches_prefilter(policy)).union(
        findings.where(~has_mentions).select("row.*")
    )
    pii_df = findings.where(has_mentions)
    revealing_terms = _find_revealing_terms(
        pii_df, _term_counts(docs, findings, policy), docs.count(), policy
    )
    return clean_df, pii_df.select("number", "row").join(
        revealing_terms, "number", "left"
    )


def _matches_prefilter(policy: RedactionPolicy) -> Column:
    return F.coalesce(
        F.col("text").rlike(build_prefilter_pattern(policy.names)), F.lit(False)
    )


def _extract_entities_and_terms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each `row` that passes the prefilter, with a unique `number` and its distinct `entities` and `terms`."""
    names = policy.names

    def build_extractor() -> ArrayFunction:
        finder = MentionFinder(names)

        def extract(texts: pa.Array) -> pa.Array:
            text_mentions = [
                (text, list(finder.mentions(text))) for text in texts.to_pylist()
            ]
            entities = [
                list({mention.entity for mention in mentions})
                for _, mentions in text_mentions
            ]
            terms = _distinct_terms(
                pa.array(
                    [mask_mentions(text, mentions) for text, mentions in text_mentions],
                    pa.string(),
                )
            )
            columns = pa.array(entities, pa.list_(pa.int64())), terms.as_lists()
            return pa.StructArray.from_arrays(columns, ["entities", "terms"])

        return extract

    extracted = map_texts(
        "row.text", "entities ARRAY<BIGINT>, terms ARRAY<STRING>", build_extractor
    )
    candidates = (
        docs.where(_matches_prefilter(policy))
        .select(F.struct("*").alias("row"))
        .withColumn("found", extracted)
    )
    return materialize(
        candidates.select(
            F.monotonically_increasing_id().alias("number"), "row", "found.*"
        ),
        "findings",
    )


def _distinct_terms(texts: pa.Array) -> Words:
    """Return the distinct normalised words and stems of each text."""
    words = Words.split(texts)
    terms = words.renamed(normalize_words(words.vocabulary))
    doc_indices, codes, _ = terms.frequencies()
    non_empty = pc.binary_length(terms.vocabulary).to_numpy()[codes] > 0
    doc_indices = doc_indices[non_empty]
    codes = codes[non_empty]
    stems = _stems(terms.vocabulary).dictionary_encode()
    stem_codes = stems.indices.to_numpy()[codes] + len(terms.vocabulary)
    doc_indices, codes, _ = count_pairs(
        np.tile(doc_indices, 2), np.concatenate([codes, stem_codes])
    )
    return Words(
        pa.concat_arrays([terms.vocabulary, stems.dictionary]),
        codes,
        doc_indices,
        len(texts),
    )


def _stems(terms: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH), ELLIPSIS, ""
    )


def _term_counts(
    docs: DataFrame, findings: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the document frequency (`with_term`) of each `term_hash`."""

    def count_documents(texts: pa.Array) -> pa.RecordBatch:
        terms = _distinct_terms(texts)
        doc_counts = np.bincount(terms.codes, minlength=len(terms.vocabulary))
        return pa.record_batch({"term": terms.vocabulary, "documents": doc_counts})

    counts = map_slices(
        docs.where(~_matches_prefilter(policy)),
        "term STRING, documents BIGINT",
        count_documents,
    )
    counts = counts.union(findings.select(F.explode("terms"), F.lit(1)))
    return counts.groupBy(F.xxhash64("term").alias("term_hash")).agg(
        F.sum("documents").alias("with_term")
    )


def _entity_classes(findings: DataFrame) -> DataFrame:
    """Collect entity equivalence `classes` by document `number` and entity document frequency (`with_entity`).

    A class is the hash of a set of documents. Entities that occur in exactly that set share disclosure scores.
    """
    doc_entities = findings.select("number", F.explode("entities").alias("entity"))
    aggregates = F.count("*").alias("with_entity"), F.bit_xor(
        F.xxhash64("number")
    ).alias("class")
    with_class = skew_join(
        doc_entities, doc_entities.groupBy("entity").agg(*aggregates), "entity", "inner"
    )
    return with_class.groupBy("number", "with_entity").agg(
        F.collect_set("class").alias("classes")
    )


def _disclosure_score(
    pair_count: Column, total: int, policy: RedactionPolicy
) -> Column:
    """Compute PMI / IC from the co-occurrence count in `total` documents and the `with_entity` and `with_term` columns."""
    prior = F.col("with_entity") / total
    posterior = (pair_count + policy.smoothing * prior) / (
        F.col("with_term") + policy.smoothing
    )
    return F.try_divide(F.log(posterior / prior), -F.log(prior))


def _find_revealing_terms(
    findings: DataFrame, term_counts: DataFrame, total: int, policy: RedactionPolicy
) -> DataFrame:
    """For each document `number`, collect as `revealing` the hashes of terms and stems that disclose any of its entities."""

    def meets_threshold(pair_count: Column) -> Column:
        return _disclosure_score(pair_count, total, policy) >= policy.threshold

    terms = findings.select(
        "number",
        F.explode(F.transform("terms", lambda term: F.xxhash64(term))).alias(
            "term_hash"
        ),
    )
    joined = skew_join(terms, term_counts, "term_hash", "inner").join(
        _entity_classes(findings), "number"
    )
    candidates = joined.where(meets_threshold(F.least("with_entity", "with_term")))
    undecided_class = F.explode_outer(
        F.when(~meets_threshold(F.lit(1)), F.col("classes"))
    )
    pairs = materialize(
        candidates.withColumn("class", undecided_class).drop("classes"),
        "co-occurrences",
    )

    guaranteed_pairs = pairs.where(F.col("class").isNull())
    undecided_pairs = pairs.where(F.col("class").isNotNull())
    pair_counts = undecided_pairs.groupBy(
        "class", "term_hash", "with_entity", "with_term"
    ).count()
    confirmed_pairs = undecided_pairs.join(
        pair_counts.where(meets_threshold(F.col("count"))),
        ["class", "term_hash"],
        "semi",
    )
    return (
        guaranteed_pairs.unionByName(confirmed_pairs)
        .groupBy("number")
        .agg(F.collect_set("term_hash").alias("revealing"))
    )


def _map_spans(
    names: tuple[str, ...],
    result_type: str,
    transform: Callable[[str, list[_Span]], object],
) -> Column:
    """Apply `transform` to each `row.text` and the sorted spans of its mentions and `revealing` terms."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def transform_spans(texts: pa.Array, revealing_hashes: pa.Array) -> pa.Array:
        finder = MentionFinder(names)
        rows = (
            (text.as_py(), hashes.as_py())
            for text, hashes in zip(texts, revealing_hashes)
        )
        return pa.array(
            [transform(text, _spans(text, finder, hashes)) for text, hashes in rows],
            arrow_type,
        )

    return transform_spans(text_or_empty("row.text"), "revealing")


def _spans(
    text: str, finder: MentionFinder, revealing_hashes: list[int] | None
) -> list[_Span]:
    mentions = list(finder.mentions(text))
    spans = [
        _Span(kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in mentions
    ]
    if revealing_hashes:
        spans += _term_spans(mask_mentions(text, mentions), revealing_hashes)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _term_spans(text: str, revealing_hashes: list[int]) -> Iterator[_Span]:
    word_spans = list(iter_word_spans(text))
    encoded = normalize_words(
        pa.array([text[start:end] for start, end in word_spans], pa.string())
    ).dictionary_encode()
    codes = np.flatnonzero(
        np.isin(spark_hash_words(encoded.dictionary), revealing_hashes)
    )
    terms = encoded.dictionary.take(codes)
    stems = _stems(terms)
    stem_is_safe = ~np.isin(spark_hash_words(stems), revealing_hashes) & (
        pc.utf8_length(terms).to_numpy() > STEM_LENGTH
    )
    replacements = dict(
        zip(
            codes.tolist(),
            pc.if_else(stem_is_safe, stems, REDACTION_PLACEHOLDER).to_pylist(),
        )
    )
    for word_span, code in zip(word_spans, encoded.indices.to_numpy().tolist()):
        if code in replacements:
            yield _Span(TERM, *word_span, replacements[code])


def _replace_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], span.replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
