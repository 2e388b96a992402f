"""Cleaners: golden cases, a line-by-line Python model of the rules, and properties."""

from __future__ import annotations

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodcast.functions import text as TX

# Python's str.isspace() set, the white space the cleaners use.
PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def scanned_clean(text: str) -> str:
    """What the production cleaner should give, found by scanning each token's characters once."""
    cleaned = []
    for token in text.split():
        if "http://" in token or "https://" in token:
            cleaned.append("LINK ")
            continue
        at = 0
        while at < len(token):
            entity = next((e for e in ("&amp;", "&quot;", "&lt;", "&gt;") if token.startswith(e, at)), None)
            if token[at] == "@":
                cleaned.append("SCREENNAME")
                break
            if entity:
                cleaned.append(" ")
            elif token[at] == "#":
                cleaned.append("HASHTAG ")
            elif token[at] not in string.punctuation and not token[at].isdecimal():
                cleaned.append(token[at])
            at += len(entity or "x")
        cleaned.append(" ")
    return " ".join("".join(cleaned).split())


GOLDEN = [
    # (input, clean_text, clean_text_markup); the inputs are made up for the test
    ("  Hello,   World!  ", "Hello World", "Hello World"),
    ("RT @bob: see https://s.example/a1 #Harbor", "RT SCREENNAME see LINK HASHTAG Harbor",
     "RT <SCREENNAME/> see httpssexamplea <HASHTAG/> Harbor"),
    ("(link:http://x.y/z) ok", "LINK ok", "linkhttpxyz ok"),
    ("bob@example.com", "bobSCREENNAME", "<SCREENNAME/>"),
    ("a&amp;b &lt;3 &quot;hi&quot;", "a b hi", "aampb lt quothiquot"),
    ("don't fer-ry 2017", "dont ferry", "dont ferry"),
    ("@ferry testifies", "SCREENNAME testifies", "<SCREENNAME/> testifies"),
    ("HTTP://X.CO/a", "HTTPXCOa", "HTTPXCOa"),
    ("123 !!!", "", ""),
    ("it&#39;s", "itHASHTAG s", "it<HASHTAG/> s"),
    ("a b ٣ “q” \U0001F600", "a b “q” \U0001F600", "a b “q” \U0001F600"),
    ("&amp;gt;", "gt", "ampgt"),
    ("@a,http://b", "LINK", "<SCREENNAME/>"),
    ("a#b", "aHASHTAG b", "a<HASHTAG/> b"),
    ("@ home", "SCREENNAME home", "<SCREENNAME/> home"),
    ("# x", "HASHTAG x", "<HASHTAG/>  x"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_golden_clean_text(spark):
    got = _apply(spark, TX.clean_text, [g[0] for g in GOLDEN])
    assert got == [g[1] for g in GOLDEN]


def test_scanner_agrees_with_golden_cases():
    assert [scanned_clean(g[0]) for g in GOLDEN] == [g[1] for g in GOLDEN]


def test_golden_markup(spark):
    got = _apply(spark, TX.clean_text_markup, [g[0] for g in GOLDEN])
    assert got == [g[2] for g in GOLDEN]


def test_steps(spark):
    assert _apply(spark, TX.mask_links, ["(link:http://x.y/z) ok", "HTTP://X.CO/a", "x" * 6000 + "https://a"]) == [
        "LINK ok", "HTTP://X.CO/a", "LINK"]
    assert _apply(spark, TX.mask_mentions, ["bob@example.com", "@ home", "a@b@c"]) == [
        "bobSCREENNAME", "SCREENNAME home", "aSCREENNAME"]
    assert _apply(spark, TX.mark_hashtags, ["#Harbor", "a#b", "# x"]) == ["HASHTAG Harbor", "aHASHTAG b", "HASHTAG  x"]
    assert _apply(spark, TX.decode_entities, ["&amp;gt;", "&AMP;", "&#39;"]) == [" & gt;", "&AMP;", "&#39;"]
    assert _apply(spark, TX.strip_punctuation_digits, ["don't fer-ry 2017", "Ⅷ １ ½"]) == [
        "dont ferry ", "Ⅷ  ½"]
    assert _apply(spark, TX.squeeze_whitespace, ["  Hello,   World!  ", "a​b　 c"]) == [
        "Hello, World!", "a​b c"]


def test_white_space_class_is_pythons(spark):
    values = [f"a{c}b" for c in PY_WS] + ["a​b"]
    got = _apply(spark, TX.squeeze_whitespace, values)
    assert got == ["a b"] * len(PY_WS) + ["a​b"]


PIECES = list("ab@#:/&;.,'- \t\n0123") + ["http://", "https://", "&amp;", "&quot;", "\u00a0", "\u0663", "\u0130"]
text_strategy = st.lists(st.sampled_from(PIECES), max_size=20).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=20))
def test_clean_text_matches_a_character_scan(spark, values):
    got = _apply(spark, TX.clean_text, values)
    assert got == [scanned_clean(v) for v in values]
    again = _apply(spark, TX.clean_text, got)
    assert again == got
    for out in got:
        assert not any(ch in string.punctuation for ch in out)
        assert "  " not in out and not re.search(r"\d", out)


@pytest.mark.parametrize("value", ["", "   ", "　"])
def test_blank(spark, value):
    assert _apply(spark, TX.clean_text, [value]) == [""]
