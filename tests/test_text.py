import unicodedata

import pytest
from pyspark.sql import functions as F

from moodmap.functions import text as tx
from moodmap.functions.accents import accent_steps
from moodmap.operators.cleaning import clean_posts

STOPS = ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k", "l", "m", "n", "o", "p", "q",
         "r", "s", "t", "u", "v", "w", "x", "y", "z", "re", "ve", "isn", "th",
         "the", "is", "my", "here", "at", "me"]

# Captions and their hand-traced cleaned form.
CASES = [
    ("Amazing 🌞 Beautiful Zurich", "amazing beautiful zurich"),
    ("Sunny morning @anna #lake me@x.ch", "sunny morning"),
    ("Café à Genève", "cafe geneve"),
    ("great view https://www.example.com/a/b today", "great view today"),
    ("lovely.sunset tonight friends", "tonight friends"),
    ("visit http://my-site.ch", "visit http: my-"),
    ("look: here is my cat", "look cat"),
    ("amazing", ""),
    ("amazing!", "amazing "),
    ("the, mountain", "the mountain"),
    ("happy days :) :D :P <3 (:", "happy days :) :p"),
    ("rainy :/ weekend", "rainy : weekend"),
    ("good :smile: times", "good :smile times"),
    ("love😍 😍love (sunny) lake", "love😍 lake"),
    ("#only #tags", ""),
    ("snow_day wow!!!great", "snow day wow great"),
    ("tabs\tand\nnew lines\x1cseparated", "tabs and new lines separated"),
]


def _run(spark, rows, fn):
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_cleaning_cases(spark):
    got = _run(spark, [c for c, _ in CASES], lambda c: tx.clean_caption(c, STOPS))
    assert got == [e for _, e in CASES]


def test_clean_posts_drops_empty_and_null(spark):
    rows = [(1, c) for c, _ in CASES] + [(2, None), (3, "")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    got = sorted(r.text for r in clean_posts(df, STOPS).collect())
    assert got == sorted(e for _, e in CASES if e)


def test_accents_match_python_nfd(spark):
    samples = ["Café à Vèrbach", "ß ø ł stay", "Ǆ Å Ω", "한국어 텍스트 각", "ো x \U0001d15e",
               "ḗ ǘ ṏ x́y", "é̂", "plain ascii", ""]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.t for r in tx.apply_steps(df, "t", accent_steps()).collect()]
    want = ["".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
            for s in samples]
    assert got == want
    assert got[0] == "Cafe a Verbach"


@pytest.mark.parametrize("caption,expected", [
    ("pi is 3.14 ok", "pi is   ok"),
    ("see lovely.sunset", "see  "),
    ("visit http://my-site.ch", "visit http://my- "),
    ("WWW.Example.com", " .com"),
    ("no link here", "no link here"),
])
def test_remove_urls(spark, caption, expected):
    assert _run(spark, [caption], tx.remove_urls) == [expected]


@pytest.mark.parametrize("caption,expected", [
    ("wow!!!great", "wow great"), ("look:", "look"), ("amazing!", "amazing "),
    ("a::", "a:"), ("x/y_z", "x y z"),
])
def test_normalize_punctuation(spark, caption, expected):
    assert _run(spark, [caption], tx.normalize_punctuation) == [expected]


@pytest.mark.parametrize("caption,expected", [
    ("1234567", ""), ("12345678", "12345678"), ("a   b  cd", "a  b cd"), ("       ", ""),
    ("abc\t\tdefgh", "abc\t\tdefgh"),
])
def test_min_length_gate(spark, caption, expected):
    assert _run(spark, [caption], tx.min_length_gate) == [expected]


def test_mentions_and_stopwords(spark):
    assert _run(spark, ["  Hi @Bob  see #Tag and me@x.ch  "], tx.strip_mentions_hashtags) == ["hi see and"]
    assert _run(spark, ["The the, the end"], lambda c: tx.remove_stopwords(c, STOPS)) == ["The the, end"]
    assert _run(spark, ["love😍 😍love Big ab abc :p! :)x"], tx.keep_words_emoticons) == ["love😍 abc :p!"]


def test_cleaning_chain_evaluated_once(spark):
    """The drop of empty captions must not copy the cleaning chain into a filter."""
    df = spark.createDataFrame([(1, "great view https://x.com today")], "post_id long, text string")
    plan = clean_posts(df, STOPS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("https?://") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_punctuation_of_a_joined_caption_equals_that_of_its_tokens(spark):
    tokens = ["foo:.", "bar::", "baz:", ":smile:", "end.:", "a/b_c::!", "fine"]
    rows = spark.createDataFrame([(" ".join(tokens[i:] + tokens[:i]),) for i in range(len(tokens))], "text string")
    by_token = F.array_join(F.transform(F.filter(F.split("text", " "), lambda t: t.rlike(tx.KEEP_PATTERN)), tx.normalize_token), " ")
    assert rows.where(~tx.filter_tokens(F.col("text"), ["none"]).eqNullSafe(by_token)).count() == 0
