"""Which tokens of two tokenizers cover the same text, and which pairs go together in a corpus.

One tokenizer reports where its tokens lie in characters, the other in bytes of its pieces'
surface.  These spans give the cuts; where several tokens share one character, the bytes that
each token decodes to refine them.  Byte offsets where tokens of both end cut a text into groups.

No token of either tokenizer continues from a word into the white space behind it, so texts are
aligned in parts that begin there, and parts that come up again are looked up.

Two tokens that end together hold the same last bytes, so the shorter is the end of the longer
one.  A token has no more such ends than bytes, which bounds the number of different pairs by the
total length of both vocabularies, however large the corpus: about half a million pairs for
vocabularies of 50,000 and 32,000 tokens.  The table of pairs may therefore be broadcast.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from moodmap.llm.batches import bound_batches, extended, lists, slices
from moodmap.llm.bpe import byte_letters
from moodmap.session import new_work_dir

#: Parts whose alignment a worker remembers; as many earlier ones stay until they are not used again.
KNOWN_PARTS = 200_000
#: New parts that are encoded as one text: both tokenizers are slower on short and on very long ones.
RUN = 200
#: A pair of tokens is one number: the first tokenizer's id times this, plus the second one's.
PAIR = 1 << 20
_PARTS = re.compile(r"(?<=\S)(?=[ \n])")
_SPACE = "▁"


class Aligned(NamedTuple):
    """The alignment of a text or of a part of it."""

    first: int  #: tokens of the first tokenizer
    second: int  #: tokens of the second one
    cuts: int  #: groups
    groups: str  #: ids by group, as in ``a1,a2|b1;a3|b2,b3;``
    links: bytes  #: pairs of tokens that end together, as 64-bit integers


class Aligner:
    """Two tokenizers: ``byte_level`` and ``pieces`` are the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = {c: b for b, c in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        # the space before a text is given with it, as parts within a text have their own
        model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.b_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(_SPACE, " ").encode()
                        for p in model.pieces]
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # how an id is written within a group and at the end of its side of the group
        self.written = [f"{i}{mark}" for tokens, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                        for mark in marks for i in range(len(tokens))]
        self.known: dict[str, Aligned | None] = {}
        self.earlier: dict[str, Aligned | None] = {}

    def _ends_a(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of the first tokenizer and the byte at which each ends; none if their bytes are not the text's."""
        found = self.a.encode(text, add_special_tokens=False)
        if b"".join(map(self.a_bytes.__getitem__, found.ids)) != data.tobytes():
            return None
        ids, spans = np.array(found.ids), np.array(found.offsets)
        first_bytes = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        within = np.r_[spans[1:, 0] < spans[:-1, 1], False]  # the next token begins in the same character
        return ids, np.where(within, np.cumsum(self.a_size[ids]), first_bytes[spans[:, 1]])

    def _ends_b(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """The same of the second tokenizer."""
        spans = [(p.id, p.end) for p in self.b.encode(text, return_type="proto").pieces]
        if b"".join([self.b_bytes[i] for i, _ in spans]) != data.tobytes():
            return None
        ids, ends = np.array(spans).T
        within = np.diff(ends, prepend=0) != self.b_size[ids]  # the bytes of a character outside the vocabulary share its span
        return ids, np.where(within, np.cumsum(self.b_size[ids]), ends)

    def align(self, parts: list[str]) -> list[Aligned] | None:
        """Align consecutive parts of one text; none if a tokenizer does not give the text back unchanged."""
        text = "".join(parts)
        data = np.frombuffer(text.encode(), np.uint8)
        if (a := self._ends_a(text, data)) is None or (b := self._ends_b(text, data)) is None:
            return None
        (a_ids, a_ends), (b_ids, b_ends) = a, b
        cut = np.zeros((2, len(data) + 1), bool)
        cut[0, a_ends] = cut[1, b_ends] = True
        cut = cut.all(0)
        group = np.cumsum(cut)
        a_last, b_last = cut[a_ends], cut[b_ends]
        links = a_ids[a_last] * PAIR + b_ids[b_last]
        order = np.argsort(np.r_[2 * group[a_ends - 1], 2 * group[b_ends - 1] + 1], kind="stable")
        which = np.r_[a_ids + a_last * len(self.a_bytes), b_ids + 2 * len(self.a_bytes) + b_last * len(self.b_bytes)][order]
        written = list(map(self.written.__getitem__, which.tolist()))
        ends = np.cumsum([len(p) for p in parts] if text.isascii() else [len(p.encode()) for p in parts])
        a_at, b_at = (np.r_[0, np.searchsorted(e, ends, "right")] for e in (a_ends, b_ends))
        link_at, word_at, links = np.r_[0, group[ends]].tolist(), (a_at + b_at).tolist(), links.tobytes()
        return [Aligned(n_a, n_b, last - first, "".join(written[i:j]), links[8 * first: 8 * last])
                for n_a, n_b, first, last, i, j in zip(np.diff(a_at).tolist(), np.diff(b_at).tolist(), link_at, link_at[1:],
                                                       word_at, word_at[1:], strict=False)]

    def _learn(self, parts: set[str]) -> None:
        """Remember the alignment of parts, in runs of those that can follow each other in a text."""
        joined = [p for p in parts if not p[-1].isspace() and _SPACE not in p]
        for k in range(0, len(joined), RUN):
            run = joined[k: k + RUN]
            self.known.update(zip(run, self.align(run) or (), strict=False))
        for part in parts.difference(self.known):
            self.known[part] = (self.align([part]) or [None])[0]

    def texts(self, texts: list[str | None]) -> Iterator[Aligned | None]:
        """Align whole texts, each with a space before it."""
        parts = [_PARTS.split(" " + text) if text else [] for text in texts]
        used = set().union(*parts)
        if len(self.known) + len(used) > KNOWN_PARTS:
            self.earlier, self.known = self.known, {}
        missing = used.difference(self.known)
        new = missing.difference(self.earlier)
        self.known.update((part, self.earlier[part]) for part in missing - new)
        self._learn(new)
        for text, own in zip(texts, parts, strict=True):
            found = list(map(self.known.__getitem__, own))
            if None in found:
                # parts that differ could still make up the text together
                found = self.align([" " + text])
            if found:
                first, second, cuts, groups, links = zip(*found, strict=True)
                yield Aligned(sum(first), sum(second), sum(cuts), "".join(groups)[:-1], b"".join(links))
            else:
                yield None


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine's cores already
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Add both tokenizers' alignment over the whole ``text`` to ``docs``.

    New columns: ``n_a``, ``n_b``, ``n_groups``; ``groups``, the token ids of each group as in
    ``a1,a2|b1;a3|b2,b3``; ``links``, each pair of tokens that end together as
    ``a * 2**20 + b``.  Null and empty texts, and those that a tokenizer does not give back
    unchanged, have no tokens.  All rows and columns stay, but for earlier columns of these names.
    Strings of special tokens within a text are plain text.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("n_a", "n_b", "n_groups", "groups", "links")
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        contents = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    nothing = Aligned(0, 0, 0, "", b"")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*contents.value)
        for batch in slices(batches, "text"):
            found = [a or nothing for a in aligner.texts(batch.column("text").to_pylist())]
            first, second, cuts, groups, links = zip(*found, strict=True)
            yield pa.record_batch(
                [*batch.columns, *(pa.array(n, pa.int64()) for n in (first, second, cuts)), pa.array(groups, pa.string()),
                 lists(np.frombuffer(b"".join(links), np.int64), [len(link) // 8 for link in links])],
                [*batch.schema.names, "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.mapInArrow(run, extended(docs.schema, "n_a long, n_b long, n_groups long, groups string, links array<long>"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair, and whether no other pair of its second token has more: ``link, times, best``."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("times"))
    most = pairs.groupBy((F.col("link") % PAIR).alias("b")).agg(F.max("times").alias("most"))
    return (pairs.withColumn("b", F.col("link") % PAIR).join(most, "b")
            .select("link", "times", (F.col("times") == F.col("most")).alias("best")))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how usual each row's links are in the whole table: ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one of its second token, ties
    included; ``count_sum`` adds up the counts of all links' pairs.  Reads ``aligned`` twice.
    """
    rows = sorted(map(tuple, pair_counts(aligned).collect()))  # bounded by the vocabularies, as said above
    table = [np.array(column, np.int64) for column in zip(*rows, strict=True)] or [np.zeros(0, np.int64)] * 3
    counts = aligned.sparkSession.sparkContext.broadcast(table)
    aligned = aligned.drop("n_links", "n_best", "count_sum")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, times, best = counts.value
        for batch in batches:
            held = batch.column("links")
            at = np.searchsorted(link, held.flatten().to_numpy())
            lengths = held.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.r_[0, np.cumsum(lengths)]
            sums = [np.r_[0, np.cumsum(values[at])] for values in (best, times)]
            yield pa.record_batch([*batch.columns, pa.array(lengths.astype(np.int64)),
                                   *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                                  [*batch.schema.names, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(run, extended(aligned.schema, "n_links long, n_best long, count_sum long"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers' tokens line up in every document, and how usual their pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    written = new_work_dir(spark, "alignment")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links").write.parquet(written)
    return rate_links(spark.read.parquet(written)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
