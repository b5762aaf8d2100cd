"""Token ids of whole documents, packed into fixed-length training sequences.

Documents are tokenized, those longer than a sequence are split without loss, and the
pieces of each run of documents are packed best-fit-decreasing: from the longest piece
on, each goes into the open sequence with the least room that still holds it.  A segment
tree over the capacities finds that sequence.  A task packs a few million tokens at a
time, so memory is bounded and no row is shuffled.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from moodmap.llm.batches import Known, bound_batches, lists, slices

#: Tokens of a sequence, and tokens that a task packs together.
LENGTH = 2048
POOL = 1 << 21
#: How byte-level ranks of this kind cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST = "\0"


class _Words:
    """Encodes texts by their words between single spaces, remembering each word's ids as bytes."""

    def __init__(self, contents: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, contents.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.kind = "H" if max(ranks.values()) < 2**16 else "i"
        self.known = Known(self._ids)

    def _ids(self, word: str) -> bytes:
        # all but a text's first word and those that begin a line follow a space
        whole = word[1:] if word[:1] == FIRST else word if word[:1] == "\n" else " " + word
        return array(self.kind, self.encoding.encode_ordinary(whole)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, the same as when it is encoded in one go."""
        if not text:
            return np.zeros(0, self.kind)
        words = (FIRST + text).replace("\n", " \n").split(" ")
        # single spaces and line ends between other characters always begin a new word;
        # where white space meets more of it, or is of another kind, they may not
        if len(words) != len(text.split()) or FIRST in text:
            return np.array(self.encoding.encode_ordinary(text), self.kind)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.kind)


@lru_cache(maxsize=1)
def _words(contents: bytes) -> _Words:
    return _Words(contents)


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence of each piece; no piece is longer than ``length``.

    The tree's leaves are the possible amounts of free room, each with the open sequences
    that have it; a node tells whether any leaf below is in use.
    """
    leaves = 1 << int(length).bit_length()
    used = bytearray(2 * leaves)
    open_: list[list[int]] = [[] for _ in range(length + 1)]
    place = np.zeros(len(sizes), np.int64)
    count = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        # the least leaf in use at or after size: climb until a right-hand sibling is in use
        node = size + leaves
        if not used[node]:
            while node > 1 and (node & 1 or not used[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if used[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            bin_ = open_[room].pop()
            if not open_[room]:
                while node and used[node]:
                    used[node] = 0
                    if used[node ^ 1]:
                        break
                    node >>= 1
        else:
            room, bin_ = length, count
            count += 1
        place[i] = bin_
        if room > size:
            open_[room - size].append(bin_)
            node = room - size + leaves
            while node and not used[node]:
                used[node] = 1
                node >>= 1
    return place


def pack(docs: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """Pack the whole ``text`` of ``docs`` into sequences of ``length`` tokens.

    Returns a row per sequence: ``ids`` and ``positions`` (binary matrices' rows: ``length``
    little-endian numbers of 16 bits, or 32 for larger vocabularies or lengths), ``n_tokens``
    in use (the rest is padded with 0), and for its segments in order ``doc_ids``,
    ``doc_offsets`` (where the segment begins in its document's ids) and ``cu_seqlens``
    (cumulative lengths, from 0 on).  Positions start again at 0 with every segment.
    Joining a document's segments by offset gives its ids back.  Null and empty texts have
    no tokens and appear nowhere; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    with open(ranks_file, "rb") as file:
        contents = docs.sparkSession.sparkContext.broadcast(file.read())

    def fill(ids: list[np.ndarray], owners: list[int]) -> pa.RecordBatch:
        counts = np.array([len(i) for i in ids])
        pieces = -(-counts // length)
        owner = np.repeat(np.arange(len(ids)), pieces)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
        sizes = np.minimum(counts[owner] - offset, length)
        place = best_fit_decreasing(sizes, length)
        order = np.lexsort((offset, owner, place))
        place, owner, offset, sizes = place[order], owner[order], offset[order], sizes[order]
        bins = int(place[-1]) + 1
        starts = np.cumsum(sizes) - sizes
        segments = np.bincount(place, minlength=bins)
        first = np.cumsum(segments) - segments
        within = starts - starts[first][place]
        matrix = np.zeros((bins, length), ids[0].dtype)
        positions = np.zeros((bins, length), np.uint16 if length <= 2**16 else np.int32)
        count = np.arange(length, dtype=positions.dtype)
        for b, o, f, n, w in zip(place.tolist(), owner.tolist(), offset.tolist(), sizes.tolist(), within.tolist(), strict=True):
            matrix[b, w: w + n] = ids[o][f: f + n]
            positions[b, w: w + n] = count[:n]
        ends = np.insert(within + sizes, first, 0)
        return pa.record_batch([
            pa.array([row.tobytes() for row in matrix], pa.binary()), pa.array([row.tobytes() for row in positions], pa.binary()),
            pa.array(np.bincount(place, sizes, bins).astype(np.int32)), lists_of(owners, owner, segments),
            lists(offset.astype(np.int64), segments), lists(ends.astype(np.int32), segments + 1)],
            ["ids", "positions", "n_tokens", "doc_ids", "doc_offsets", "cu_seqlens"])

    def lists_of(owners: list[int], owner: np.ndarray, segments: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(segments)].astype(np.int32)), pa.array(owners, pa.int64()).take(pa.array(owner)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(contents.value)
        ids, owners, held = [], [], 0
        for batch in slices(batches, "text"):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = words.encode(text)
                if len(found):
                    ids.append(found)
                    owners.append(doc)
                    held += len(found)
            if held >= POOL:
                yield fill(ids, owners)
                ids, owners, held = [], [], 0
        if ids:
            yield fill(ids, owners)

    return docs.select("doc_id", "text").mapInArrow(
        run, "ids binary, positions binary, n_tokens int, doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>")


def packed_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """All documents as packed sequences; by default of the ranks in the folder TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_file)
