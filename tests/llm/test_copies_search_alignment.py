"""Equal texts, ranked search and token alignment against plain-Python versions.

All texts below are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmap.llm import exact_copies, lexical_search, token_alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LONG = "straße und ｆｕｌｌ width 🙂 " * 3000
TEXTS = ["Same text", "same TEXT", "same text ", "Ärger", "ärger", "", None, " ", LONG, LONG.upper(), LONG + "x", LONG[:-1],
         "a" * 64, "A" * 64, "a" * 65, "a" * 576, "A" * 576, "a" * 577, *["hot text " * 20] * 40, "it's  two  spaces\n\nand\tlines ",
         "<|endoftext|> <s> plain", "▁ literal ▁sign", "a▁b", "日本語 と 中文 á  x", "nul \x00 \x1c end", "same text\n",
         "12 345,67 don't stop", "\n \n  mixed   white   space"]


def table(spark, texts, ids=None):
    rows = [(i, t, "clash") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(3)


def save(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def parquet_texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_equal_texts_keep_their_largest_id(spark, tmp_path):
    save(table(spark, TEXTS), tmp_path, "documents")
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(lowered(text), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = exact_copies.document_copies(spark, str(tmp_path)).collect()
    assert len(got) == len(TEXTS) and set(map(tuple, got)) == want


def test_copies_with_repeated_and_missing_ids(spark):
    docs = table(spark, ["x", "X", "x", "y", "y", "z", None], [1, 1, None, None, None, 7, 7])
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(docs).collect())
    assert got == Counter({(1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 2, True): 2, (7, 7, 1, True): 2})
    assert exact_copies.mark_copies(docs.limit(0)).collect() == []


def test_dropping_copies_keeps_whole_rows(spark):
    docs = table(spark, ["b", "B", "c"], [1, 2, 3])
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(2, "B", "clash"), (3, "c", "clash")}


def brute_ranks(docs, items, k=10):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counts = [(i, Counter(split(lowered(t)))) for i, t in docs]
    held = Counter(term for _, c in counts for term in c)
    total, filled = sum(c.total() for _, c in counts), sum(bool(c) for _, c in counts)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * filled // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(split(lowered(text))) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("tiles", [(256, 4096), (3, 5)])
def test_ranks_equal_brute_force(spark, tmp_path, monkeypatch, tiles):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Über", "日本", "A1", "don't"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 400]))) for _ in range(150)]
    texts += ["tie breaker"] * 15
    items = [(1, "tie BREAKER?"), (2, "w1 w2 w3 w1"), (3, "hot text"), (4, None), (5, "..."), (6, "nothing-here"),
             (7, "über 日本 a1 don"), (8, " ".join(words))]
    save(table(spark, texts), tmp_path, "documents")
    save(spark.createDataFrame(items, "item_id long, text string"), tmp_path, "benchmark")
    monkeypatch.setattr(lexical_search, "TILE_DOCS", tiles[0])
    monkeypatch.setattr(lexical_search, "TILE_TERMS", tiles[1])
    monkeypatch.setattr(lexical_search, "ITEMS", tiles[1])
    got = lexical_search.benchmark_matches(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_ranks(enumerate(texts), [i for i in items if i[1]]))


def test_best_scores_keep_all_ties_apart():
    best = lexical_search.Best(1, 2)
    for doc, score in [(9, 5), (4, 5), (7, 5), (1, 0), (3, 5), (2, 4)]:
        best.add(np.array([doc]), np.array([[score]]))
    assert best.doc.tolist() == [3, 4] and best.score.tolist() == [5, 5]


def test_search_without_rows(spark):
    docs, items = table(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def brute_alignments(texts):
    """Alignments from whole texts' token bytes alone."""
    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(c): c for c in plain} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in plain)}
    rows, links = [], []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        ia = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        ib = b.encode(text) if text else []
        ba = [bytes(letter[c] for c in a.id_to_token(i)) for i in ia]
        bb = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ib]
        if b"".join(ba) != whole or b"".join(bb) != whole:
            ia, ib, ba, bb = [], [], [], []
        ea, eb = (np.cumsum([len(x) for x in t]).tolist() for t in (ba, bb))
        ends = sorted(set(ea) & set(eb))
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, at, strict=True) if low < e <= high) for ids, at in ((ia, ea), (ib, eb)))
                  for low, high in zip([0, *ends], ends, strict=False)] if len(ends) < 1000 else None
        rows.append((len(ia), len(ib), len(ends), groups))
        at_a, at_b = dict(zip(ea, ia, strict=True)), dict(zip(eb, ib, strict=True))
        links.append([(at_a[e], at_b[e]) for e in ends])
    times = Counter(link for own in links for link in own)
    most = {}
    for (_, j), n in times.items():
        most[j] = max(n, most.get(j, 0))
    return [(na, nb, n, len(own), sum(times[x] == most[x[1]] for x in own), sum(times[x] for x in own),
             groups and hashlib.sha256(";".join(groups).encode()).hexdigest() if n else "")
            for (na, nb, n, groups), own in zip(rows, links, strict=True)]


def test_alignment_equals_brute_force(spark, tmp_path, sf001):
    texts = [*TEXTS, *[t for _, t in sorted(parquet_texts(spark, sf001).items())][:150]]
    save(table(spark, texts), tmp_path, "documents")
    got = sorted(map(tuple, token_alignment.token_alignment(spark, str(tmp_path)).collect()))
    want = brute_alignments(texts)
    assert [r[0] for r in got] == list(range(len(texts)))
    for row, expected in zip(got, want, strict=True):
        assert row[1:7] == expected[:6]
        assert expected[6] is None or row[7] == expected[6]
    assert want[TEXTS.index("a▁b")][0] == 0 < want[TEXTS.index("日本語 と 中文 á  x")][0]


def test_alignment_keeps_other_columns(spark):
    files = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    docs = table(spark, ["one two", None]).withColumn("groups", F.lit(1))
    rated = token_alignment.rate_links(token_alignment.align_tokens(docs, *files))
    rows = {r.doc_id: r for r in rated.collect()}
    assert rows[0].keep_id == "clash" and rows[0].groups.count(";") == rows[0].n_links - 1 == 1 and rows[1].groups == ""
    assert token_alignment.rate_links(token_alignment.align_tokens(docs.limit(0), *files)).collect() == []
