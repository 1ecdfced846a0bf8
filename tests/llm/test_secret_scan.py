import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdback.llm import queries
from holdback.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from holdback.llm.trigram_index import (
    MAX_SEGMENT_DOCUMENTS,
    build_trigram_index,
    extract_trigrams,
)
from holdback.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    make_edge_case_rows,
)

# These credentials are fake and exist only for testing.
FAKE_SECRETS = {
    "assign": 'API_Key": "not.a.real-key"',
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "0" * 12,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Bearer " + "X" * 20,
    "url_password": "postgres://app:madeup@db.example/x",
}
REGEX_ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "ab",
        "Bca",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\b",
        "(?=a)",
        "(?i:AB)",
    ]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=5).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}", "++"]),
    ),
    max_leaves=8,
)


def matches_trigram_query(text, query):
    trigrams = set(extract_trigrams(text.encode()).tolist())
    return bool(query.evaluate(lambda trigram: np.array([trigram in trigrams])))


def scan_brute_force(text):
    return sorted(
        (tuple(span) for rule in RULES for span in rule.spans(text or "")),
        key=lambda span: span[1],
    )


@settings(max_examples=300, deadline=None)
@given(REGEX_PATTERNS, st.integers(0, 1000))
def test_trigram_query_has_no_false_negatives(pattern, seed):
    text = "".join(
        np.random.default_rng(seed).choice(["a", "b", "ab", "Bca", "é", "AB", " "], 600)
    )
    query = build_trigram_query(pattern)
    assert all(
        matches_trigram_query(matched_text, query)
        for matched_text in {match[0] for match in re.finditer(pattern, text, re.ASCII)}
    )


def test_trigram_queries_are_selective():
    query = build_trigram_query(r"(?i)api_?key\d+(foo|bar)")
    assert matches_trigram_query("APIKEY1bar", query) and matches_trigram_query(
        "foo api_key", query
    )
    assert not matches_trigram_query(
        "api key foo", query
    ) and not matches_trigram_query("apikey", query)
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_index_finds_rare_and_common_trigrams_across_segments(spark, tmp_path):
    num_docs = 2 * MAX_SEGMENT_DOCUMENTS + 5
    rows = [
        (i, f"{'Fizz' * (i % 3 == 0)} {'buzz' * (i % 500 == 0)} and more")
        for i in range(num_docs)
    ]
    docs_df = make_corpus_df(spark, rows, partitions=1)
    index = build_trigram_index(docs_df, str(tmp_path / "index"))
    candidates_df = index.candidates(
        {
            pattern: build_trigram_query(pattern)
            for pattern in ("fizz.*buzz", "buzz|absent", "absent")
        }
    )
    assert {row.doc_id: sorted(row.queries) for row in candidates_df.collect()} == {
        i: ["buzz|absent", "fizz.*buzz"][: 1 + (i % 3 == 0)]
        for i in range(0, num_docs, 500)
    }
    matched_rows = (
        find_secrets(docs_df, [SecretRule("both", "Fizz (buzz)", 1)], index)
        .filter("size(spans) > 0")
        .collect()
    )
    assert sorted((row.doc_id, *row.spans[0]) for row in matched_rows) == [
        (i, "both", 5, 9) for i in (0, 1500, 3000)
    ]


def test_indexed_scan_matches_full_scan(spark):
    secret_rows = [
        (100 + i, f"🙂 é {secret} end")
        for i, secret in enumerate(FAKE_SECRETS.values())
    ]
    assert [
        [kind for kind, _, _ in scan_brute_force(text)] for _, text in secret_rows
    ] == [[kind] for kind in FAKE_SECRETS]
    rows = [
        *make_edge_case_rows(),
        *secret_rows,
        (None, FAKE_SECRETS["access"]),
        (21, FAKE_SECRETS["slack"]),
    ]
    rows.append((99, "z " * 80_000 + FAKE_SECRETS["jwt"]))
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans])
        for row in find_secrets(make_corpus_df(spark, rows)).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, scan_brute_force(text)) for doc_id, text in rows
    )


def test_min_length_applies_after_matching_and_ties_keep_rule_order():
    assert scan_brute_force("token=short AKIA0123456789X " + "f" * 31) == []
    assert scan_brute_force("token: secret: 12345678") == []
    assert scan_brute_force(f"é token='{FAKE_SECRETS['hex']}'") == [
        ("assign", 9, 41),
        ("hex", 9, 41),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_text = f"é token = \"{FAKE_SECRETS['hex']}-x\" and {FAKE_SECRETS['access']}"
    redacted_df = redact_secrets(
        make_corpus_df(spark, [*make_edge_case_rows(), (50, secret_text)])
    )
    expected_df = make_corpus_df(
        spark, [*make_edge_case_rows(), (50, 'é token = "[REDACTED]" and [REDACTED]')]
    )
    assert redacted_df.columns == expected_df.columns and to_sorted_tuples(
        redacted_df.collect()
    ) == to_sorted_tuples(expected_df.collect())


def test_find_secrets_handles_empty_corpus(spark):
    assert find_secrets(make_corpus_df(spark, [])).collect() == []


def test_query_hashes_base_rule_spans(spark):
    assign_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    base_rules = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = []
    for row in read_fixture_rows("documents", "sf0.01"):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in base_rules
            for match in re.finditer(pattern, row["text"])
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        counts = [serialized_spans.count(kind) for kind, *_ in base_rules]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        queries.secret_scan(spark, data_dir("sf0.01")).collect()
    ) == to_sorted_tuples(expected)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f"é token='{FAKE_SECRETS['hex']}'"),
        (2, f"Secret: {FAKE_SECRETS['access']}"),
        (3, "password=short"),
        (4, None),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: (row.spans, row.base_sha256)
        for row in queries.secret_scan(spark, str(tmp_path)).collect()
    }
    expected_spans = {
        1: "assign:2:41,hex:9:41",
        2: "assign:0:28,access:8:28",
        3: "",
        4: "",
    }
    assert actual == {
        doc_id: (spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected_spans.items()
    }
