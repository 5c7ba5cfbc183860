"""Dictionary matching: edge cases and agreement with a brute-force scan."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cograph.operators.mentions import extract_mentions

METHODS = ["trie", "regex", "join"]


def brute_force(terms: list[str], text: str | None) -> list[str]:
    """At each position take the longest term starting there, else move on."""
    out, i = [], 0
    if not text or not terms:
        return out
    while i < len(text):
        hit = max((t for t in terms if text.startswith(t, i)), key=len, default=None)
        if hit:
            out.append(hit)
            i += len(hit)
        else:
            i += 1
    return out


def tag(spark, terms, texts, method, keep_empty=True):
    lines = spark.createDataFrame(
        [("s", "f", i, t) for i, t in enumerate(texts)],
        "source string, file_path string, line_no long, text string",
    )
    term_df = spark.createDataFrame([(t,) for t in terms], "term string")
    rows = extract_mentions(lines, term_df, method=method, keep_empty=keep_empty).collect()
    return {r.line_no: r.mentions for r in rows}


@pytest.mark.parametrize("method", METHODS)
def test_longest_term_wins_at_a_position(spark, method):
    got = tag(spark, ["甲乙", "甲乙丙", "甲乙(丁)"], ["甲乙丙见甲乙(丁)"], method)
    assert got[0] == ["甲乙丙", "甲乙(丁)"]


@pytest.mark.parametrize("method", METHODS)
def test_shorter_matches_after_a_skipped_start(spark, method):
    assert tag(spark, ["acca", "bc", "c"], ["aabcac"], method)[0] == ["bc", "c"]


@pytest.mark.parametrize("method", METHODS)
def test_null_empty_and_no_dictionary(spark, method):
    got = tag(spark, ["Ann"], [None, "", "Ann"], method, keep_empty=False)
    assert got == {2: ["Ann"]}
    assert tag(spark, [], ["Ann"], method, keep_empty=False) == {}


@pytest.mark.parametrize("method", METHODS)
def test_case_and_accents_are_exact(spark, method):
    composed, decomposed = "Kavé", "Kavé"
    got = tag(spark, [composed, "Kavo"], [f"{decomposed} KAVO {composed}Kavo"], method)
    assert got[0] == [composed, "Kavo"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    terms=st.lists(st.text(alphabet="abc", min_size=1, max_size=4), min_size=1, max_size=6, unique=True),
    texts=st.lists(st.text(alphabet="abcd", max_size=20), min_size=1, max_size=5),
)
def test_matchers_agree_with_brute_force(spark, terms, texts):
    expected = {i: brute_force(terms, t) for i, t in enumerate(texts)}
    for method in METHODS:
        got = tag(spark, terms, texts, method)
        assert {i: got.get(i, []) for i in expected} == expected, method
