"""Byte-pair encoding of whole texts as a stream, and decoding back to text.

A merge can only be undone by merges that rank before it and start inside its span,
so every merge list has a fixed number of bytes after which a token is settled.
:func:`lookahead` computes that number from the list.  The encoder keeps a window of a
few times that length, hands out the settled tokens and goes on behind them, so memory
does not grow with the length of a text or of a single word.

Works with tokenizer files whose model is a byte-level merge list with an end-of-word
suffix: text is composed (NFC), lower-cased and cut at white space.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import Known, bound_batches, extended, lists, slices


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """Bytes behind a token that can still change whether it stands."""

    def length(piece: str) -> int:
        return len(piece.removesuffix(suffix)) if suffix else len(piece)

    settled: dict[str, int] = {}
    taken: dict[str, int] = {}
    for left, right in merges:
        whole = left + right
        settled[whole] = max(settled.get(whole, 0), settled.get(right, 0), taken.get(right, 0),
                             settled.get(left, 0) - length(right))
        taken[left] = max(taken.get(left, 0), length(right) + settled.get(right, 0))
    return max([0, *settled.values(), *taken.values()])


class Encoder:
    """The tokens of words and texts under one tokenizer file's contents."""

    def __init__(self, contents: str) -> None:
        spec = json.loads(contents)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.lookahead = lookahead(pairs, self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for piece, i in [*self.vocab.items(), *self.special.items()]:
            self.pieces[i] = piece
        self.letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known = Known(self._chunk)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Join neighbours, the earliest merge of the list first, until none applies."""
        rank, none = self.rank.get, len(self.rank)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i: i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Token ids of one word given byte by byte, each as soon as it is settled."""
        size = 4 * self.lookahead + 64
        window: list[str] = []
        for byte in data:
            if len(window) == size:
                done = 0
                for piece in self._merge(window[:]):
                    if done + len(piece) > size - self.lookahead:
                        break
                    done += len(piece)
                    yield self.vocab[piece]
                window = window[done:]
            window.append(self.letters[byte])
        if window:
            window[-1] += self.suffix
            yield from (self.vocab[piece] for piece in self._merge(window))

    def _chunk(self, chunk: str) -> bytes:
        """Ids, as 32-bit integers, of text without white space."""
        words = (chunk,) if chunk.isalpha() else self.split.findall(chunk)
        return array("i", [i for word in words for i in self._word(word)]).tobytes()

    def _word(self, word: str) -> Iterable[int]:
        data = word.encode()
        if len(data) > 4 * self.lookahead:
            return self.stream(data)
        window = [self.letters[b] for b in data]
        window[-1] += self.suffix
        return [self.vocab[piece] for piece in self._merge(window)]

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # each character is lower-cased alone: no special form of sigma at a word's end
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # Python also splits at the separators 28 to 31, which are not white space here
        chunks = re.split(r"[^\S\x1c-\x1f]+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        return b"".join(map(self.known.__getitem__, chunks))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null one has none.  Special tokens in the text count as such."""
        if not text:
            return np.zeros(0, np.int32)
        if self.apart is None or "<" not in text:
            return np.frombuffer(self._plain(text), np.int32)
        return np.frombuffer(b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self._plain(part)
                                      for part in self.apart.split(text)), np.int32)


class Decoder:
    """Turns ids into text step by step.

    ``pieces`` gives the vocabulary's own entries with a space between them, which is how
    a tokenizer file without a decoder reads.  Otherwise bytes are collected into
    characters, a character that several tokens share is held back until it is complete,
    and a word's end becomes a space.
    """

    def __init__(self, encoder: Encoder, pieces: bool = False) -> None:
        self.encoder, self.pieces, self.begun = encoder, pieces, False
        self.held = b""
        self.bytes = {c: b for b, c in enumerate(encoder.letters)}

    def feed(self, ids: Iterable[int]) -> str:
        if self.pieces:
            text = " ".join(map(self.encoder.pieces.__getitem__, ids))
            text, self.begun = (" " + text if self.begun and text else text), self.begun or bool(text)
            return text
        out = []
        special = set(self.encoder.special.values())
        for i in ids:
            piece = self.encoder.pieces[i]
            if i in special:
                self.held += piece.encode() + b" "
            else:
                ends = bool(self.encoder.suffix) and piece.endswith(self.encoder.suffix)
                piece = piece.removesuffix(self.encoder.suffix) if ends else piece
                self.held += bytes(self.bytes[c] for c in piece) + b" " * ends
            # hold back up to three bytes that begin a longer character
            cut = len(self.held)
            for back in range(1, min(3, cut) + 1):
                lead = self.held[-back]
                if lead >= 0xC0:
                    cut -= back * (back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4))
                if lead < 0x80 or lead >= 0xC0:
                    break
            out.append(self.held[:cut].decode("utf-8", "replace"))
            self.held = self.held[cut:]
        return "".join(out)

    def end(self) -> str:
        """What is left of an unfinished character."""
        text, self.held = self.held.decode("utf-8", "replace"), b""
        return text


@lru_cache(maxsize=2)
def _encoder(contents: str) -> Encoder:
    return Encoder(contents)


def worker_encoder(contents) -> Encoder:
    """The encoder of a broadcast tokenizer file, built once in each Python worker."""
    return _encoder(contents.value)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (text read back from the ids) to ``docs``.

    Encodes the whole ``text`` of every row; a null or empty text has no ids and decodes
    to an empty text.  All rows and columns stay, but for earlier columns of these two names.
    The tokenizer file is read here and sent to the executors; its size is fixed.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("ids", "decoded")
    with open(tokenizer_file, encoding="utf-8") as file:
        contents = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(contents)
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            decoded = [Decoder(encoder, pieces=True).feed(i.tolist()) for i in ids]
            yield pa.record_batch([*batch.columns, lists(np.concatenate(ids), [len(i) for i in ids]),
                                   pa.array(decoded, pa.string())], [*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, extended(docs.schema, "ids array<int>, decoded string"))


def default_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_file or default_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
