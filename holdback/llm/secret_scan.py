"""Detect and redact credentials, using a trigram index to select the rules to run on each document.

Each rule's regex is compiled to a Boolean trigram query, and the regex itself runs only on documents that match
the query. A rule with no required trigrams, such as a run of hex digits, runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length, coalesce, col, isnull, lit, struct, when

from holdback.llm.tasks import apply_arrow_udf, text_or_empty
from holdback.llm.trigram_index import TrigramIndex, build_trigram_index
from holdback.llm.trigram_query import MATCH_ALL, build_trigram_query
from holdback.operators.skew import lookup_join
from holdback.sources.scratch import create_scratch_folder

REDACTED = "[REDACTED]"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Span(NamedTuple):
    """The location of a secret as code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects secrets of at least ``min_length`` characters in capture group ``group``.

    Matches are leftmost and non-overlapping. The span covers only the secret, or the entire match if
    ``whole_match`` is set. Case folding and shorthand character classes are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the span of each secret that this rule finds in ``text``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield Span(
                    self.kind, *match.span(0 if self.whole_match else self.group)
                )


# Assignments to credential-like names, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----).)*+-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1),
)
# Listings report the whole assignment, including the name, whereas redaction replaces only the value.
LISTING_RULES = tuple(replace(rule, whole_match=rule in BASE_RULES) for rule in RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then by rule order.

    Spans of different kinds may overlap. An empty or null text has no spans. Each row is verified against its own
    text, even if its id is duplicated, and a row with a null id is checked against every rule. ``index`` must cover
    these documents; by default one is built in the shared scratch folder.
    """
    spans_type = "array<struct<kind:string, start:bigint, end:bigint>>"
    return _scan(
        docs.select("doc_id", "text"), rules, index, _to_span_array, spans_type
    ).select("doc_id", col("found").alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text``, or each run of overlapping or adjacent secrets, with ``REDACTED``.

    If ``length_column`` is given, it is set to the new code point count in redacted rows. All other rows and
    columns are unchanged.
    """
    row = col("row").withField("text", coalesce("found", "row.text"))
    if length_column:
        row = row.withField(
            length_column, coalesce(char_length("found"), col("row")[length_column])
        )
    return (
        _scan(docs, rules, index, _redact_texts, "string")
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: TrigramIndex | None,
    report: Callable,
    result_type: str,
) -> DataFrame:
    """Return each ``row`` with its ``doc_id`` and ``found``, the result of ``report`` on its text and spans."""
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    selective_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    index = index or build_trigram_index(
        docs, create_scratch_folder(docs.sparkSession, "trigrams")
    )

    df = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    df = lookup_join(df, index.candidates(selective_queries), "doc_id", "left")
    candidate_kinds = when(
        isnull("doc_id"), lit(list(selective_queries)).cast("array<string>")
    ).otherwise(col("queries"))
    verify = partial(
        _verify_candidates, rules, queries.keys() - selective_queries.keys(), report
    )
    return df.withColumn(
        "found",
        apply_arrow_udf(
            df, verify, result_type, text_or_empty("row.text"), candidate_kinds
        ),
    )


def _verify_candidates(
    rules: Sequence[SecretRule],
    always: set[str],
    report: Callable,
    texts: pa.Array,
    candidate_kinds: pa.Array,
) -> pa.Array:
    def iter_findings() -> Iterator[tuple[str, list[Span]]]:
        for text_scalar, candidates in zip(
            texts, candidate_kinds.to_pylist(), strict=True
        ):
            text, kinds = text_scalar.as_py(), always.union(candidates or ())
            spans = [
                span
                for rule in rules
                if rule.kind in kinds
                for span in rule.spans(text)
            ]
            yield text, sorted(spans, key=lambda span: span.start)

    return report(iter_findings())


def _to_span_array(findings: Iterator[tuple[str, list[Span]]]) -> pa.Array:
    return pa.array([spans for _, spans in findings], pa.list_(_SPAN_TYPE))


def _redact_texts(findings: Iterator[tuple[str, list[Span]]]) -> pa.Array:
    """Return the redacted texts, with null for texts without secrets to avoid sending them back to the JVM."""
    return pa.array(
        [_redact(text, spans) if spans else None for text, spans in findings],
        pa.string(),
    )


def _redact(text: str, spans: list[Span]) -> str:
    clean_segments = [text[: spans[0].start]]
    position = spans[0].end
    for span in spans[1:]:
        if span.start > position:
            clean_segments.append(text[position : span.start])
        position = max(position, span.end)
    return REDACTED.join([*clean_segments, text[position:]])
