"""Caption cleaning as Spark column expressions.

The cleaning rules run in this order:

1. :func:`strip_mentions_hashtags` -- lower-case, split on white space, drop
   every token holding ``@`` or ``#`` (mentions, inline hashtags, e-mails);
2. :func:`moodmap.functions.accents.strip_accents` -- NFD, drop nonspacing marks;
3. :func:`remove_urls` -- replace link-like spans by a space;
4. :func:`filter_tokens` -- keep tokens that are not stop words and start like
   a word or an emoticon, normalise their punctuation;
5. :func:`min_length_gate` -- blank short captions, collapse double spaces.

Everything is a built-in expression (regular expressions and array lambdas),
so cleaning runs in the JVM next to the scan with no Python workers and no
shuffle.  White space means Unicode white space plus U+001C..U+001F, the
characters Python's ``str.split()`` splits on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.functions.accents import accent_steps

# Runs of white space: Unicode White_Space plus the four information separators.
WHITESPACE = r"(?U)[\s\x{1C}-\x{1F}]+"

# A word character: Unicode letter, digit or underscore.
WORD = r"[\p{L}\p{N}_]"

# Link-like spans: optional scheme, optional "www" plus any character, then
# word.word with optional /path parts and a trailing slash.
URL_PATTERN = rf"(?:https?://)?(?:www[\s\S])?{WORD}++\.{WORD}+(?:/{WORD}+)*/?"
# What every link-like span holds; captions without it are left alone.
URL_DOT = rf"\.{WORD}"

# Start of a token worth keeping: an ASCII emoticon (":smile:", "<3"-like,
# ":)"-like) followed by end or sentence punctuation, or a lower-case word of
# three or more characters.  The "]" after the backslash is a literal bracket,
# which joins two emoticon alternatives into one character class.
KEEP_PATTERN = (r"^(?:(?::" + WORD + r"+:|<[/\]?3|\[()\\*$][-^]?[:;=]"
                r"|[:;=8][-^]?[3p$*\\)(/|])(?:[!.?]|$)|[a-z][a-z'_-]+[a-z])")

# Sentence punctuation turned into one space per run, inside a token.
PUNCTUATION_RUN = r"[.!?_,/]+"

MIN_LENGTH = 7


def split_words(c: Column) -> Column:
    """Tokens between runs of white space; no empty tokens."""
    return F.filter(F.split(c, WHITESPACE), lambda t: t != F.lit(""))


def join_words(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def strip_mentions_hashtags(c: Column) -> Column:
    """Lower-case; drop tokens containing ``@`` or ``#``; join with single spaces."""
    tokens = split_words(F.lower(c))
    kept = F.filter(tokens, lambda t: ~(t.contains("@") | t.contains("#")))
    return join_words(kept)


def remove_urls(c: Column) -> Column:
    """Replace each link-like span (leftmost, non-overlapping) by one space."""
    return F.when(c.rlike(URL_DOT), F.regexp_replace(c, URL_PATTERN, " ")).otherwise(c)


def remove_stopwords(c: Column, stops: list[str]) -> Column:
    """Drop tokens equal to a stop word; compare whole tokens exactly."""
    stop_set = [F.lit(w) for w in stops]
    return join_words(F.filter(split_words(c), lambda t: ~t.isin(*stop_set)))


def keep_words_emoticons(c: Column) -> Column:
    """Keep tokens whose start looks like a word or an emoticon, unchanged."""
    return join_words(F.filter(split_words(c), lambda t: t.rlike(KEEP_PATTERN)))


def normalize_token(t: Column) -> Column:
    """Punctuation runs become one space, then one trailing colon goes."""
    return F.regexp_replace(F.regexp_replace(t, PUNCTUATION_RUN, " "), ":$", "")


def normalize_punctuation(c: Column) -> Column:
    return join_words(F.transform(split_words(c), normalize_token))


def filter_tokens(c: Column, stops: list[str]) -> Column:
    """Step 4: stop words out, word/emoticon tokens in, punctuation normalised.

    The steps before leave no white space but plain spaces.  Punctuation is normalised in the
    joined caption, where a token's trailing colon is the one before a space or the end.
    """
    stop_set = [F.lit(w) for w in stops]
    kept = F.filter(F.split(c, " "), lambda t: ~t.isin(*stop_set) & t.rlike(KEEP_PATTERN))
    return F.regexp_replace(F.regexp_replace(join_words(kept), r":(?= |\z)", ""), PUNCTUATION_RUN, " ")


def min_length_gate(c: Column) -> Column:
    """'' for 7 characters or fewer, else double spaces collapsed pairwise."""
    return F.when(F.length(c) > MIN_LENGTH, F.replace(c, F.lit("  "), F.lit(" "))).otherwise(F.lit(""))


def cleaning_steps(stops: list[str]) -> list:
    """The five cleaning rules, in order, as successive column rewrites."""
    return ([strip_mentions_hashtags] + [_beyond_ascii(step) for step in accent_steps()] + [remove_urls]
            + [lambda c: filter_tokens(c, stops), min_length_gate])


def _beyond_ascii(step):
    """A step that leaves captions of ASCII characters alone, which have as many bytes as characters."""
    return lambda c: F.when(F.octet_length(c) > F.length(c), step(c)).otherwise(c)


def apply_steps(df: DataFrame, column: str, steps: list) -> DataFrame:
    """Rewrite ``column`` with each step in turn, one projection per step.

    Several steps refer to their input more than once (a guard and its two
    branches).  Separate projections let Catalyst keep each intermediate value
    instead of inlining, and so recomputing, the earlier steps.
    """
    for step in steps:
        df = df.withColumn(column, step(F.col(column)))
    return df


def clean_caption(c: Column, stops: list[str]) -> Column:
    """All five steps as one expression (for small inputs and literals)."""
    for step in cleaning_steps(stops):
        c = step(c)
    return c
