"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, secrets and personal data below are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmap.llm import (bpe, components, decontaminate, language_id, ngram_join, packing, personal_data,
                         quality, secrets, vector_join, warc)
from moodmap.session import new_work_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
COPY = " ".join(f"word{i}" for i in range(60))
TEXTS = [COPY, COPY.upper(), COPY + " and one more", COPY.replace("word30 ", ""), "one two three", "One  two\nthree",
         "one two", "", None, " \n ", "x" * 50_000, "é ü " * 400, " ".join(f"other{i % 50}" for i in range(3000)), "a b c d e"]


def documents(spark, texts, extra="x string"):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def brute_groups(texts, ids=None):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = list(TEXTS)
    for size in (6, 12, 40, 150):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in range(0, size // 6 + 2):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(spark, texts, "node string")).collect()}
    assert got == brute_groups(texts)
    assert ngram_join.similar_groups(documents(spark, texts).limit(0)).count() == 0


def test_sets_are_compared_only_with_those_they_meet(monkeypatch):
    rng = np.random.RandomState(3)
    sets = [np.sort(rng.randint(0, 2**62, 300).astype(np.uint64)) for _ in range(300)]
    sets += [np.sort(np.r_[s[i % 9:], s[:5] + np.uint64(1)]) for i, s in enumerate(sets[:40])]
    signed = []
    for s in sets:
        found, owner, _, least = ngram_join.signatures([s])
        signed.append(np.concatenate([np.sort(found[owner == i])[: (owner == i).sum() - n + 1] for i, n in enumerate(least)]))
    compared, runs = [], ngram_join._runs
    monkeypatch.setattr(ngram_join, "_runs", lambda starts, lengths: compared.append(lengths.sum()) or runs(starts, lengths))
    root = ngram_join.link_forest(sets, signed)
    assert root.tolist() == [*range(300), *range(40)]
    assert sum(compared) < 10 * sum(map(len, signed))


def test_sets_that_only_meet_are_told_apart_before_they_are_compared(spark, monkeypatch):
    """A chain of texts, each somewhat like the next, is not one candidate group."""
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**9)}" for _ in range(2300)]
    texts = [" ".join(words[i: i + 300]) for i in range(0, 2000, 50)]
    texts.append(texts[0] + " more")
    found, connect = [], ngram_join.components
    monkeypatch.setattr(ngram_join, "components", lambda edges: found.append(connect(edges)) or found[-1])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(spark, texts)).collect()}
    assert got == brute_groups(texts)
    assert found[0].count() == 2


def test_many_sets_with_one_signature_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SKETCHED", 3)
    texts = [COPY + f" and {i}" for i in range(6)] + [COPY.replace("word30 ", ""), "one two three"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(spark, texts)).collect()}
    assert got == brute_groups(texts)


def test_sketches_differ_in_no_more_bits_than_sets_do_in_shingles():
    rng = np.random.RandomState(5)
    for size in (1, 7, 31, 33, 500, 4000):
        a = rng.randint(0, 2**62, size).astype(np.uint64)
        b = np.r_[a[size // 10:], rng.randint(0, 2**62, size // 20).astype(np.uint64)]
        bits = [np.frombuffer(ngram_join.sketch(s), np.uint64) for s in (a, b)]
        width = min(map(len, bits))
        a_, b_ = (np.bitwise_xor.reduce(x.reshape(-1, width)) for x in bits)
        assert np.bitwise_count(a_ ^ b_).sum() <= len(np.setxor1d(a, b))


def test_repeated_ids_keep_their_own_texts(spark):
    other = " ".join(f"else{i}" for i in range(60))
    rows = [(5, COPY), (5, other), (5, other), (2, other + " more"), (9, COPY + " more"), (None, COPY), (None, "alone"), (7, None)]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str)
    assert got == sorted([(5, 56, 5), (5, 56, 2), (5, 56, 2), (2, 57, 2), (9, 57, 5), (None, 56, 5), (None, 1, None), (7, 0, 7)], key=str)


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = spark.createDataFrame([*path, *[(100, i) for i in range(101, 120)], (7, 7), (200, 200)], "a long, b long")
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    texts = [*TEXTS, "Don't  <|endoftext|>x ΑΣ İ 12\x1c3", "haha" * 3000]
    got = bpe.encode_and_decode(documents(spark, texts, "ids string"), path).collect()
    for row in got:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == library.decode(want, skip_special_tokens=False)


def test_decoder_holds_back_unfinished_characters():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    decoder = bpe.Decoder(encoder)
    text = "naïve 𝔘𝔫𝔦 漢字 mix"
    assert "".join(decoder.feed([i]) for i in encoder.encode(text).tolist()) + decoder.end() == text.lower() + " "


def test_packing_is_lossless_and_best_fit(spark):
    rng = np.random.RandomState(1)
    for length in (7, 64):
        sizes = rng.randint(1, length + 1, 300)
        free = []
        for size in sorted(sizes, reverse=True):
            fits = [f for f in free if f >= size]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else length) - size)
        place = packing.best_fit_decreasing(sizes, length)
        assert place.max() + 1 == len(free) and np.bincount(place, sizes).max() <= length
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoding = packing._Words(file.read()).encoding
    parts = {}
    for row in packing.pack(documents(spark, TEXTS), path, 64).collect():
        ids, positions = np.frombuffer(row.ids, np.uint16), np.frombuffer(row.positions, np.uint16)
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[-1] == row.n_tokens
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            parts.setdefault(doc, []).append((offset, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: [i for _, p in sorted(found) for i in p] for d, found in parts.items()} == {
        i: encoding.encode_ordinary(t) for i, t in enumerate(TEXTS) if t}


def test_benchmark_items_with_few_edits_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix a strange potion in the old tower"
    edited = item.replace("quick", "quack").replace("seven", "sevn")
    far = " ".join(w[::-1] for w in item.split())
    texts = [item, "before " + edited.upper() + " after", far, "", None, item[:40], "x " * 5000 + item]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Old tower!"), (1, item)], "item_id long, text string")
    got = {(r.doc_id, i.item_id, i.edits) for r in decontaminate.mark_items(documents(spark, texts), benchmark).collect() for i in r["items"]}
    assert got == {(0, 1, 0), (1, 1, 2), (6, 1, 0), (0, 4, 0), (1, 4, 0), (6, 4, 0)}


def test_short_and_unspaced_items_are_found_within_texts():
    chinese = "机器学习模型在训练数据中见过测试题目时会给出虚高的分数因此必须先把这些题目从语料里删除干净才行"
    search = decontaminate.Items(((1, "Paris"), (2, chinese), (3, "猫"), (4, "what is it?"), (5, "...")))
    assert search.find("They met in PARIS, once") == {1: 0} and search.find("parisian") == {}
    assert search.find("前面的话" + chinese + "后面的话") == {2: 0}
    assert search.find("前面" + chinese[:20] + "狗" + chinese[21:] + "后面") == {2: 1}
    assert search.find("黑猫警长 says: What is it") == {3: 0, 4: 0} and search.find("what is item") == {}


def fewest_edits(item, text):
    """Edit distance of an item to the part of a text that is nearest, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_found_items_equal_brute_force_edit_distances():
    rng = random.Random(6)
    words = ["sun", "sea", "moon", "tree", "ärger", "a", "stone"]
    items = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 12, 20]))) for _ in range(25)]
    search = decontaminate.Items(tuple(enumerate(items)))
    hits = 0
    for _ in range(60):
        text = list(" ".join([*rng.choices(words, k=4), rng.choice(items), *rng.choices(words, k=4)]))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "ö", "aa"])
        plain = decontaminate.normal_bytes("".join(text)).decode()
        edits = {i: fewest_edits(f" {item} ", plain) for i, item in enumerate(items)}
        want = {i: n for i, n in edits.items() if n <= (len(items[i]) + 2) // decontaminate.CHARACTERS_PER_EDIT}
        assert search.find("".join(text)) == want
        hits += sum(n > 0 for n in want.values())
    assert hits > 5


def test_archives_refer_equal_payloads_to_one_response(spark):
    rows = [(1, "http://a/\r\nx", "same"), (5, "u", "same"), (3, "u", "same"), (4, None, None), (9, "u", ""), (7, "u", "a\r\n\r\nWARC/1.1\r\né" * 9000)]
    folder = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, folder).collect()}
    full = {p: (h or "").encode() for p, _, h in rows}
    refers = {1: 5, 3: 5, 4: 9}
    assert got == {p: ("revisit" if p in refers else "response", refers.get(p), len(h), base64.b32encode(hashlib.sha1(h).digest()).decode())
                   for p, h in full.items()}


def test_archives_take_pages_without_an_id(spark):
    folder = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(None, "u", "same"), (2, "u", "same"), (None, None, None)], "page_id long, url string, html string"), folder)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, folder).collect()}
    assert got == {(None, "response", None, 4), (2, "response", None, 4), (None, "response", None, 0)}


def test_vector_links_find_planted_copies(spark):
    rng = np.random.RandomState(3)
    base = rng.randn(300, 16)
    near = base[:60] + rng.randn(60, 16) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:5]]))]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [None] * 16)]
    got = {r.vec_id: r for r in vector_join.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.concatenate([base, near, base[:5]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    mine = np.array([got[i].n_links for i in range(len(unit))])
    assert (mine <= links).all() and mine.sum() >= 0.9 * links.sum()
    assert all(got[i].kept and got[i].n_links == 0 and got[i].component_id == i for i in range(900, 905))


def test_language_and_quality_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [r for r in quality.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) >= 0.95
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language_id.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held]) >= 0.97


def test_scores_of_odd_texts(spark):
    docs = documents(spark, TEXTS, "score string")
    rows = quality.score_quality(docs, quality.LineField()).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    profiles = language_id.fit_profiles(spark.createDataFrame([("the cat", "en"), ("der Hund", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    rows = {r.text: r for r in language_id.identify(documents(spark, ["the cat", "Der Hund", None, "", "12 !"]), profiles).collect()}
    assert [rows[t].lang_pred for t in ("the cat", "Der Hund", None, "", "12 !")] == ["en", "de", "und", "und", "und"]


def test_secret_patterns(spark):
    text = 'é Password: "hunter42x", token=abc api_key = k9/k9+k9 AKIA' + "Q7" * 9 + " " + "0af" * 8 + " " + "abc" * 7
    found = secrets.find_secrets(documents(spark, [text, None, ""]), secrets.Network()).collect()
    assert [(s.kind, text[s.start: s.end]) for s in found[0].secrets] == [
        ("assign", 'Password: "hunter42x'), ("assign", "api_key = k9/k9+k9"), ("access", "AKIA" + "Q7" * 9), ("hex", "0af" * 8)]
    assert found[1].secrets == found[2].secrets == []


def test_secret_network_learns_what_patterns_label(spark):
    rng = random.Random(4)
    docs = [f'the token = "{rng.getrandbits(160):040x}" and {rng.randrange(10**16, 10**17)} are here' for _ in range(200)]
    network = secrets.fit_network(documents(spark, docs))
    missed = ["the key is " + f"{rng.getrandbits(160):040X}"[:23] + " so " for _ in range(20)]
    score = network.score([network.window(t, *secrets.candidates(t)[0]) for t in docs[:50]])
    assert (score > network.threshold).mean() > 0.9
    assert len(network.score([network.window(t, *secrets.candidates(t)[0]) for t in missed])) == 20


def test_secret_network_learns_from_every_document(spark, monkeypatch):
    # keys and numbers made up for the test; several tasks learn from them
    rng = random.Random(5)
    docs = [f"number {rng.randrange(10**17, 10**18)} here" for _ in range(400)] + [f"token={rng.getrandbits(160):040x}" for _ in range(200)]
    monkeypatch.setattr(secrets, "SHARE", 100)
    network = secrets.fit_network(documents(spark, docs))
    score = network.score([network.window(t, *secrets.candidates(t)[0]) for t in docs])
    assert (score[:400] > network.threshold).mean() < 0.05 and (score[400:] > network.threshold).mean() > 0.8


def test_secret_network_goes_through_all_windows(monkeypatch):
    network, seen = secrets.Network(), set()
    windows = network.array([f"{i:080}".encode() for i in range(30_000)])
    monkeypatch.setattr(network, "step", lambda some, *_: seen.update(map(bytes, some)))
    network.learn(iter([[windows[:20_000], windows[:0]], [windows[20_000:25_000], windows[25_000:]]]), [windows[:9], windows[-9:]])
    assert len(seen) == 30_000


def test_personal_data_patterns_and_redaction(spark):
    text = "é a.b@mail.example.com, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 or +1 (555) 555-0100."
    docs = documents(spark, [text, None, ""])
    found = personal_data.find_personal_data(docs, personal_data.Tagger())
    row, *rest = found.withColumn("clean", personal_data.redacted("text", "personal")).collect()
    assert [(s.kind, text[s.start: s.end]) for s in row.personal] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert row.clean == "é <email>, 10.0.0.256 <ip> card <card> or <phone>."
    assert [r.personal for r in rest] == [[], []] and [r.clean for r in rest] == [None, ""]


def test_fixed_patterns_equal_plain_ones():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@% -", [3, 4, 5, 2, 1, 1, 1], k=rng.randrange(5, 30)))
        got = personal_data.pattern_spans(text)
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) < 256 for p in m[0].split("."))]
            assert [s[1:] for s in got if s[0] == kind] == want
    long = "7" * 200_000 + " " + "a" * 200_000 + "@ " + "0" * 5_000 + "1.2.3.4"
    assert [(k, long[b - 5: b]) for k, _, b in personal_data.pattern_spans(long)] == [("ip", "2.3.4")]


def test_tagger_learns_labelled_windows():
    rng = random.Random(5)
    texts = [f"so {''.join(rng.choices('abcdef', k=rng.randrange(9)))} write to {rng.choice('xyz')}{rng.randrange(99)}@mail.example.com or not" for _ in range(300)]
    data = np.zeros((300, personal_data.WIDTH), np.uint8)
    labels = np.zeros_like(data)
    for i, t in enumerate(texts):
        data[i, : len(t)] = personal_data.codes(t)
        (_, a, b), = personal_data.pattern_spans(t)
        labels[i, a:b] = 1
    tagger = personal_data.Tagger().fit(data[:200], labels[:200], 60)
    got = tagger.decode(list(data[200:]))
    assert np.mean([(g == t).mean() for g, t in zip(got, labels[200:], strict=True)]) > 0.95


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_pipeline_stages_keep_the_documents_columns(spark, data_root, table):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    rows = pipeline.run(spark, f"{data_root}/{table}")
    assert rows.columns == [*docs.columns, "ids", "decoded"]
    assert 0 < rows.count() < docs.count()


def test_pipeline_stages_leave_further_columns_alone(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = f"{data_root}/sf0.001"
    names = ["score", "predicted", "items", "personal"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select(*[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names], "*")
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *names).collect()
        assert rows and all(tuple(r)[1:] == tuple(f"{n}{r.doc_id}" for n in names) for r in rows)
