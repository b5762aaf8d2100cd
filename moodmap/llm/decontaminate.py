"""Documents that hold benchmark items, allowing for small edits.

Text and items are compared as lower-case words with single spaces.  An item may differ by
one edit in every 25 characters, so a shorter one is found word for word.  It is cut into one
piece more than its edits: whatever they hit, one piece stays whole.  One pass over a document finds all exact pieces, and
around each the bit-parallel edit distance (Myers, 1999) decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, extended, slices

#: Characters of an item for each edit that it may differ by.
CHARACTERS_PER_EDIT = 25
#: Items searched for in one pass over the documents; more take further passes.
ITEMS = 20_000

#: Letters of scripts that put no spaces between words: an item may begin or end beside them.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_INNER_ENDS = regex.compile(rf"^ (?={_UNSPACED})|(?<={_UNSPACED}) $")
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def normal_bytes(text: str) -> bytes:
    """Lower-case words of a text with single spaces, one before the first and after the last."""
    if not text.isascii():
        text = text.lower()
    return b" " + b" ".join(text.encode("utf-8", "replace").translate(_TABLE).split()) + b" "


def least_edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``."""
    size = len(item)
    last, full = 1 << (size - 1), (1 << size) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, now = full, 0, size
    best = now
    for c in text:
        same = where.get(c, 0)
        x = same | down
        d = ((((x & up) + up) ^ up) | x) & full
        plus, minus = down | (full & ~(d | up)), up & d
        if plus & last:
            now += 1
        elif minus & last:
            now -= 1
        plus = plus << 1 & full
        up = (minus << 1 | (~(d | plus))) & full
        down = plus & d
        best = min(best, now)
    return best


class Items:
    """Pieces of all items of one pass, ready to be searched for."""

    def __init__(self, items: tuple[tuple[int, str], ...]) -> None:
        self.items: list[tuple[int, str, int, int]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = _INNER_ENDS.sub("", normal_bytes(text).decode("utf-8", "replace"))
            if not item.strip():
                continue
            edits = len(item) // CHARACTERS_PER_EDIT
            cuts = np.linspace(0, len(item), edits + 2).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                # found in bytes: one character of the text for each
                piece = item[a:b].encode().decode("latin-1")
                pieces.setdefault(piece, []).append((len(self.items), len(item[:a].encode())))
            self.items.append((item_id, item, edits, len(item.encode())))
        self.search = ahocorasick.Automaton()
        for piece, at in pieces.items():
            self.search.add_word(piece, (len(piece), at))
        if pieces:
            self.search.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Items that a whole text holds, with their fewest edits."""
        if not text:
            return {}
        data = normal_bytes(text)
        found: dict[int, int] = {}
        if not self.items:
            return found
        tried = set()
        for end, (size, at) in self.search.iter(data.decode("latin-1")):
            for i, offset in at:
                item_id, item, edits, length = self.items[i]
                start = end + 1 - size - offset
                # an edit moves at most one character, of up to four bytes; near starts share a try
                slack = 4 * edits + 4
                if found.get(item_id) == 0 or (i, start // (slack + 1)) in tried:
                    continue
                tried.add((i, start // (slack + 1)))
                part = data[max(0, start - 2 * slack): max(0, start + length + 2 * slack)].decode("utf-8", "ignore")
                distance = least_edits(item, part)
                if distance <= edits:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


@lru_cache(maxsize=2)
def _items(items: tuple[tuple[int, str], ...]) -> Items:
    return Items(items)


def mark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``items`` to ``docs``: the benchmark items a row holds, as an array of ``item_id, edits``.

    Reads whole texts of ``docs`` (``text``) and all of ``benchmark`` (``item_id``, ``text``).
    The items are sent to the executors in passes of bounded size.  Null, empty and wordless
    texts hold nothing and are found nowhere; a repeated item counts once.  All rows and other
    columns stay.
    """
    bound_batches(docs.sparkSession)
    spark = docs.sparkSession
    benchmark = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-benchmark.count() // ITEMS))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
    docs = docs.drop("items")
    schema = extended(docs.schema, "items array<struct<item_id: bigint, edits: int>>")
    docs = docs.withColumn("items", F.array().cast(schema["items"].dataType))
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = spark.sparkContext.broadcast(tuple(sorted(map(tuple, part.collect()), key=str)))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            search = _items(items.value)
            for batch in slices(batches, "text"):
                found = [before + [{"item_id": i, "edits": e} for i, e in search.find(text).items()]
                         for before, text in zip(batch.column("items").to_pylist(), batch.column("text").to_pylist(), strict=True)]
                yield pa.record_batch([*batch.columns[:-1], pa.array(found, kind)], batch.schema.names)

        docs = docs.mapInArrow(run, schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for every document and benchmark item that it holds, with the fewest edits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.item_id", "item.edits")
