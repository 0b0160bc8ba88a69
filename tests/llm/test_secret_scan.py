"""All keys, tokens and passwords in this module are fake test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm.queries import secret_spans
from martsmith.llm.secret_scan import RULES, Rule, find_secrets
from martsmith.llm.trigram_index import build_trigram_postings, find_candidates
from martsmith.llm.trigram_query import extract_required_trigrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    make_dirty_df,
)
from tests.support import data_dir, collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP0" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 İİ PassWord = 'made-up-1' and api_key:{ACCESS_KEY}, AKIASHORT",
    'token=secret: swallowed-by-the-first token=short APIKEY"= madeup12',
    f"secret={'0a' * 16} {'f' * 31} x{'1' * 40}x",
    f"{ACCESS_KEY} {ACCESS_KEY.lower()} ghp_{'x' * 36} Bearer {'Zz' * 12}==",
    "-----BEGIN MADE UP PRIVATE KEY----- pas ass ssw swd",
    "é" * 8191 + ACCESS_KEY + " " * 100_000 + "passwd:at-the-very-end",
    "token=abcdefgh " * 2000,
]


def scan_with_regex(text: str | None, rules=RULES) -> list[tuple]:
    return [
        (rule.kind, match.start(), match.end(), match.start(rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


def matches_required_trigrams(text: str, pattern: str) -> bool:
    return all(
        any(
            all(trigram in text.lower() for trigram in alternative)
            for alternative in clause
        )
        for clause in extract_required_trigrams(pattern)
    )


def test_secret_spans_match_regex_scan_on_sample_corpus(spark):
    expected = []
    base_kinds = ("assign", "access", "hex")
    for row in read_parquet_rows("sf0.01", "documents"):
        matches = sorted(scan_with_regex(row["text"]), key=lambda span: span[1])
        spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in matches]
        digest = hashlib.sha256(
            ",".join(s for s in spans if s.startswith(base_kinds)).encode()
        )
        counts = (sum(span.startswith(kind) for span in spans) for kind in base_kinds)
        expected.append((row["doc_id"], *counts, digest.hexdigest(), ",".join(spans)))
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        secret_spans(spark, data_dir("sf0.01"))
    ) == collect_sorted_rows(expected)


def test_find_secrets_matches_regex_scan_on_edge_cases(spark):
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(TEXTS)
        for span in scan_with_regex(text)
    ]
    assert collect_sorted_rows(
        find_secrets(make_dirty_df(create_documents_df(spark, TEXTS)))
    ) == collect_sorted_rows(expected)
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_prebuilt_index_supports_new_rules_and_prunes_documents(spark):
    docs = create_documents_df(spark, ["my PIN-1234", "spin-off", "nothing", "pi n-"])
    postings = build_trigram_postings(docs)
    rule = Rule("pin", r"PIN-([0-9]{4})", group=1)
    candidates = find_candidates(
        postings, {"pin": extract_required_trigrams(rule.pattern)}
    )
    assert collect_sorted_rows(candidates) == [(0, ["pin"]), (1, ["pin"])]
    assert collect_sorted_rows(find_secrets(docs, [rule], postings)) == [
        (0, "pin", 3, 11, 7)
    ]


def test_required_trigrams():
    def get_sorted_trigrams(pattern):
        return [
            sorted(map(sorted, clause)) for clause in extract_required_trigrams(pattern)
        ]

    assert get_sorted_trigrams("AKIA[A-Z]+") == [[["aki", "kia"]]]
    assert get_sorted_trigrams(r"abc\d+(def|ghij?)") == [[["abc"]], [["def"], ["ghi"]]]
    assert get_sorted_trigrams(r"(abc.*x|y+def)") == [[["abc"], ["def"]]]
    assert [rule.kind for rule in RULES if not get_sorted_trigrams(rule.pattern)] == [
        "hex"
    ]
    for pattern in (
        "ab",
        "abc|x",
        "(abc)?",
        r"abc\p{L}",
        "abc[a[b]]",
        "[^a][^b][^c]",
        "(?iu)sss",
    ):
        assert get_sorted_trigrams(pattern) == []


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "abc", "Cabb", "[ab]", "[^a]", "[a-c]", ".", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from("? * + +? {2} {4} {1,2} {0}".split()),
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, database=None, max_examples=150)
@given(PATTERNS, st.data())
def test_trigram_filter_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcCé"))
    assert matches_required_trigrams(text, pattern)


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError, match="different kind"):
        find_secrets(create_documents_df(spark, []), [RULES[0], RULES[0]])
