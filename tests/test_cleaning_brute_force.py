"""Caption cleaning against a plain-Python restatement of the rules, on whole tables."""

import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from moodmap.operators.cleaning import clean_posts
from moodmap.plans import inputs

URL = re.compile(r"(https?://)?(www.)?\w+\.\w+(/\w+)*/?")
KEEP = re.compile(r"(?:(?::\w+:|<[/\]?3|\[()\\*$][-^]?[:;=]|[:;=8][-^]?[3p$*\\)(/|])(?:[!.?]|$)"
                  r"|[a-z][a-z'_-]+[a-z])")
PUNCT = re.compile(r"[.!?_,/]+")


def python_clean(text, stops):
    step = " ".join(t for t in text.lower().split() if "@" not in t and "#" not in t)
    step = "".join(c for c in unicodedata.normalize("NFD", step) if unicodedata.category(c) != "Mn")
    step = URL.sub(" ", step)
    kept = [re.sub(r":\Z", "", PUNCT.sub(" ", t)) for t in step.split()
            if t not in stops and KEEP.match(t)]
    step = " ".join(kept)
    return step.replace("  ", " ") if len(step) > 7 else ""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cleaning_matches_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    stops = inputs.stops(spark, folder)
    posts = inputs.posts(spark, folder).where(F.col("text").isNotNull()) \
        .select("post_id", "harvested_at", "text", F.col("text").alias("raw"))
    got = {(r.post_id, r.harvested_at, r.raw): r.text for r in clean_posts(posts, stops).collect()}
    stop_set = set(stops)
    mismatches = []
    for r in posts.collect():
        want = python_clean(r.raw, stop_set)
        have = got.get((r.post_id, r.harvested_at, r.raw), "")
        if want != have:
            mismatches.append((r.raw, want, have))
    assert not mismatches, f"{len(mismatches)} differ, e.g. {mismatches[:3]}"


ALPHABET = ("abcdeXYZ  \t\n\x1c\x1f\xa0 @#:;=8<3()[]\\*$-^p!.?_,/'|"
            "éàüñÅΩßøł́̈ǅ한각😍🌞ো" + "wwwhtps")


def test_cleaning_matches_python_on_random_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=300, database=None, suppress_health_check=list(HealthCheck))
    @given(st.text(alphabet=ALPHABET, max_size=40))
    def collect(text):
        samples.append(text)

    collect()
    stops = ["the", "a", "re", "p"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "post_id long, text string")
    got = {r.post_id: r.text for r in clean_posts(df, stops).collect()}
    for i, text in enumerate(samples):
        assert got.get(i, "") == python_clean(text, set(stops)), repr(text)
