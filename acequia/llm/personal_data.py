"""PII detection using weak supervision, with no labeled data and no Python in tasks.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts the
candidates across the corpus by votes and shape features, producing a table of bounded size. From these
counts, expectation-maximization estimates each labeler's reliability. The resulting soft labels train a
logistic regression span classifier, which is evaluated as a Spark expression.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.llm.corpus import document_join_condition, select_texts
from acequia.llm.labelers import (
    CONTEXT_CHARS,
    PII_KINDS,
    dispatch_by_kind,
    labeler_votes,
)
from acequia.llm.logistic import fit_logistic, sigmoid_column, sigmoid
from acequia.sources.storage import materialize

# Prior on labeler reliability, as pseudo-counts: 16 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 16, 20
RELIABILITY_RANGE = (0.55, 0.99)
# Soft label for candidates on which all labelers abstain.
NO_SUPPORT_PROBABILITY = 0.02
EM_ITERATIONS = 200
L2_PENALTY = 0.01


class PiiFindings(NamedTuple):
    """The PII spans of each document and each labeler's reliability (estimated fraction of correct votes)."""

    documents: DataFrame
    reliabilities: dict[str, float]


def find_personal_data(docs: DataFrame, threshold: float = 0.6) -> PiiFindings:
    """Detect PII, returning `doc_id`, `text_hash` and `spans` (in `labelers.PII_KINDS` order, then by start) per row.

    Each span has a `kind`, `start` and `end` (exclusive) in code points, `base` and the classifier's `score`.
    Base spans are the valid, leftmost, non-overlapping matches of each base kind, and are always kept. Any
    other candidate is kept if its score meets the threshold and it overlaps neither a base span nor an
    earlier accepted candidate, ordering by start, then longest first, then kind.

    Null and empty texts have no spans. Each row is searched independently, including rows with null or
    duplicate ids.
    """
    rows = materialize(_scan(select_texts(docs)), "personal-candidates")
    vote_cols = labeler_votes(F.col("value"), F.col("before"), F.col("is_valid"))
    featurized = _extract_candidates(rows).select(
        "row",
        "kind",
        "start",
        "end",
        "base",
        F.array(*vote_cols.values()).alias("votes"),
        _shape_features().alias("shape"),
    )
    candidates = materialize(featurized, "personal-votes")

    feature_counts = candidates.groupBy("kind", "votes", "shape").count()
    training_rows = sorted(
        feature_counts.select("votes", _span_features(), "count").collect()
    )
    votes, features, counts = (
        map(np.array, zip(*training_rows))
        if training_rows
        else (np.empty((0, len(vote_cols))),) * 2 + (np.empty(0),)
    )
    reliabilities, soft_labels = estimate_reliabilities(votes, counts)
    score = _span_probability(*fit_logistic(features, soft_labels, counts, L2_PENALTY))

    accepted = candidates.withColumn("score", score).filter(
        F.col("base") | (F.col("score") >= threshold)
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    documents = rows.join(_collect_spans_by_row(accepted), "row", "left").select(
        "doc_id", "text_hash", spans
    )
    return PiiFindings(documents, dict(zip(vote_cols, reliabilities.tolist())))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and the PII probability of each row of `votes`, weighted by `counts`.

    Assumes that labelers make independent errors and are better than chance.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(EM_ITERATIONS):
        pii_probs = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        reliabilities = np.clip(
            (expected_correct + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES),
            *RELIABILITY_RANGE
        )
    return reliabilities, np.where(votes.any(axis=1), pii_probs, NO_SUPPORT_PROBABILITY)


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Replace each PII span in `text` with its kind in brackets, such as `[EMAIL]`.

    Overlapping spans are merged under the first span's label. Null texts and all other columns are unchanged.
    """
    doc_spans = materialize(
        findings.documents.filter(F.size("spans") > 0).distinct(), "personal-spans"
    )
    sorted_spans = F.array_sort(
        F.transform(
            doc_spans["spans"], lambda span: F.struct(span.start, span.end, span.kind)
        )
    )
    sorted_spans = sorted_spans.cast(
        "array<struct<start: int, end: int, kind: string>>"
    )

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = docs["text"].substr(acc.end + 1, span.start - acc.end)
        appended = F.concat(
            acc.text, preceding_text, F.format_string("[%s]", F.upper(span.kind))
        )
        text = F.when(span.start < acc.end, acc.text).otherwise(appended)
        return F.struct(text.alias("text"), F.greatest(acc.end, span.end).alias("end"))

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc.text, F.substr(docs["text"], acc.end + 1))

    redacted = F.aggregate(
        sorted_spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        append_remaining_text,
    )
    joined = docs.join(
        doc_spans, document_join_condition(docs, doc_spans), "left"
    ).withColumn("text", F.coalesce(redacted, docs["text"]))
    return joined.drop(*(doc_spans[name] for name in doc_spans.columns))


def _scan(texts: DataFrame) -> DataFrame:
    """Assign row ids and extract `matches`, each with the length and suffix of the text since the previous match."""

    def build_matches(kind_id: int, name: str, pattern: str) -> Column:
        def to_match_struct(pair: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind_id).alias("kind"),
                index.alias("place"),
                pair[name].alias("value"),
                F.length(pair["gap"]).alias("skipped"),
                F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            )

        gaps = F.slice(F.split("text", pattern), 1, F.size(name)).alias("gap")
        return F.when(
            F.size(name) > 0, F.transform(F.arrays_zip(name, gaps), to_match_struct)
        ).otherwise(F.array())

    extracted = texts.withColumns(
        {
            kind.name: F.regexp_extract_all("text", F.lit(kind.pattern), 0)
            for kind in PII_KINDS
        }
    )
    all_matches = F.concat(
        *(
            build_matches(kind_id, kind.name, kind.pattern)
            for kind_id, kind in enumerate(PII_KINDS)
        )
    )
    return extracted.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text_hash",
        all_matches.alias("matches"),
    )


def _extract_candidates(rows: DataFrame) -> DataFrame:
    value = F.col("value")
    end = F.sum(F.col("skipped") + F.length(value)).over(
        Window.partitionBy("row", "kind").orderBy("place")
    )
    with_offsets = rows.select("row", F.inline("matches")).withColumn("end", end)
    validated = with_offsets.withColumns(
        {
            "start": F.col("end") - F.length(value),
            "base": dispatch_by_kind(lambda kind: F.lit(kind.base)),
            "is_valid": dispatch_by_kind(lambda kind: kind.is_valid(value)),
        }
    )
    return validated.filter(~F.col("base") | F.col("is_valid"))


def _shape_features() -> Column:
    value = F.col("value")
    flags = (
        value.rlike("[0-9]"),
        value.rlike(r"\p{Lu}"),
        value.rlike(r"\p{Ll}"),
        F.length(value) >= 16,
    )
    return F.array(*flags).cast("array<int>")


def _span_features() -> Column:
    """Build the span classifier's feature vector: votes, shape features and one-hot encoded kind."""
    kind_one_hot = F.array(
        *((F.col("kind") == kind_id).cast("int") for kind_id in range(len(PII_KINDS)))
    )
    return F.concat("votes", "shape", kind_one_hot)


def _span_probability(intercept: float, weights: Sequence[float]) -> Column:
    terms = F.zip_with(
        _span_features(),
        F.lit(list(map(float, weights))),
        lambda value, weight: value * weight,
    )
    return sigmoid_column(F.aggregate(terms, F.lit(intercept), lambda acc, x: acc + x))


def _collect_spans_by_row(accepted: DataFrame) -> DataFrame:
    start = F.col("start")
    end = F.col("end")
    is_base = F.col("base")
    row_window = Window.partitionBy("row")
    preceding_window = row_window.orderBy(start, end.desc(), "kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_previous_end = F.max(end).over(preceding_window)
    next_base_start = F.min(F.when(is_base, start)).over(
        row_window.orderBy(start.desc())
    )
    has_no_overlap = (F.coalesce(max_previous_end, start) <= start) & (
        F.coalesce(next_base_start, end) >= end
    )
    retained = accepted.withColumn("stays", is_base | has_no_overlap).filter("stays")

    kind_names = F.lit([kind.name for kind in PII_KINDS])
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("kind", "start", "end", "base", "score"))
    )
    named_spans = F.transform(
        sorted_spans, lambda span: span.withField("kind", kind_names[span["kind"]])
    )
    return retained.groupBy("row").agg(named_spans.alias("spans"))
