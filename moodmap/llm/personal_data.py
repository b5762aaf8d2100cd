"""Personal data in whole texts: fixed patterns, and a character model for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A bidirectional LSTM
reads windows around every digit and every @ and scores each character for each kind; a
conditional random field adds how kinds follow one another.  Windows overlap: their scores
are averaged, each character's by how central it is, and one best labelling is decoded over
all of a stretch of windows.  The model is trained on windows of a bounded sample of
documents, labelled with what the patterns find in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, extended, slices
from moodmap.llm.secrets import span_counts, span_text

KINDS = ("email", "ip", "card", "phone")
#: Documents that training windows are taken from, and windows, at most; chosen by a hash.
SAMPLE, WINDOWS = 20_000, 4_000
#: Characters of a window, and from one window to the next.
WIDTH, STRIDE = 64, 32

# an address begins where its run of characters does or where the one before ended; trying other places takes quadratic time
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns by kind, then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text)]
    if _MARK.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text that hold all its digits and @, with half a window on either side."""
    found: list[list[int]] = []
    for m in _MARK.finditer(text):
        if found and m.start() - STRIDE <= found[-1][1]:
            found[-1][1] = m.end() + STRIDE
        else:
            found.append([max(0, m.start() - STRIDE), m.end() + STRIDE])
    return [(a, min(b, len(text))) for a, b in found]


def codes(text: str) -> np.ndarray:
    """A small number for each character: ASCII as it is, with one more for all others."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """A bidirectional LSTM over characters with transition scores between labels."""

    HIDDEN = 20

    def __init__(self) -> None:
        random, size = np.random.RandomState(3), self.HIDDEN
        self.parts = {}
        for side in "fb":
            self.parts["in" + side] = random.randn(128, 4 * size) * 0.3
            self.parts["in" + side][:, size: 2 * size] += 1
            self.parts["back" + side] = random.randn(size, 4 * size) / np.sqrt(size)
        self.parts["out"] = random.randn(2 * size + 1, len(KINDS) + 1) * 0.1
        self.parts["move"] = np.eye(len(KINDS) + 1)
        self.trained = False

    def _read(self, side: str, data: np.ndarray) -> tuple[np.ndarray, list]:
        size = self.HIDDEN
        wave, back = self.parts["in" + side], self.parts["back" + side]
        h = c = np.zeros((len(data), size))
        hidden, kept = np.empty((data.shape[1], len(data), size)), []
        for t in range(data.shape[1]):
            z = wave[data[:, t]] + h @ back
            gates = _sigmoid(z[:, : 3 * size])
            i, f, o = gates[:, :size], gates[:, size: 2 * size], gates[:, 2 * size:]
            g = np.tanh(z[:, 3 * size:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            kept.append((i, f, o, g, before, squashed, h))
            h = o * squashed
            hidden[t] = h
        return hidden, kept

    def scores(self, data: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Label scores by window, character and label."""
        ahead, kept = self._read("f", data)
        behind, kept_back = self._read("b", data[:, ::-1])
        both = np.concatenate([ahead, behind[::-1], np.ones((*ahead.shape[:2], 1))], 2)
        return (both @ self.parts["out"]).transpose(1, 0, 2), (both, kept, kept_back)

    def _slopes(self, side: str, data: np.ndarray, kept: list, error: np.ndarray, slopes: dict) -> None:
        size, back = self.HIDDEN, self.parts["back" + side]
        dh = dc = np.zeros((len(data), size))
        outer, inner = np.zeros_like(back), np.empty((data.shape[1], len(data), 4 * size))
        for t in range(data.shape[1] - 1, -1, -1):
            i, f, o, g, before, squashed, h = kept[t]
            dh = dh + error[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
            inner[t] = dz
            outer += h.T @ dz
            dh, dc = dz @ back.T, dc * f
        seen = np.eye(128)[data.T.ravel()]
        slopes["in" + side], slopes["back" + side] = seen.T @ inner.reshape(-1, 4 * size), outer

    def _expect(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected labels and transitions of the random field."""
        move = np.exp(self.parts["move"])
        local = np.exp(scores - scores.max(2, keepdims=True))
        steps = scores.shape[1]
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, steps):
            now = (ahead[:, t - 1] @ move) * local[:, t]
            ahead[:, t] = now / now.sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            now = (behind[:, t + 1] * local[:, t + 1]) @ move.T
            behind[:, t] = now / now.sum(1, keepdims=True)
        label = ahead * behind
        label /= label.sum(2, keepdims=True)
        pair = ahead[:, :-1, :, None] * move * (behind * local)[:, 1:, None]
        return label, (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))

    def fit(self, data: np.ndarray, labels: np.ndarray, steps: int = 160) -> Tagger:
        """Climb the likelihood of labelled windows; digits are drawn anew each time they are seen."""
        if not labels.any():
            return self
        random = np.random.RandomState(4)
        some, none = np.flatnonzero(labels.any(1)), np.flatnonzero(~labels.any(1))
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for step in range(1, steps + 1):
            rows = np.r_[random.choice(some, 48), random.choice(none, 16) if len(none) else some[:0]]
            batch, truth = data[rows], labels[rows]
            free = (batch >= 48) & (batch < 58) & (truth != 1 + KINDS.index("ip"))
            batch = np.where(free, random.randint(48, 58, batch.shape), batch).astype(np.uint8)
            scores, (both, kept, kept_back) = self.scores(batch)
            expected, moves = self._expect(scores)
            hot = np.eye(len(KINDS) + 1)
            error = ((hot[truth] - expected) / len(rows)).transpose(1, 0, 2)
            seen = np.zeros_like(moves)
            np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
            slopes = {"out": np.einsum("tbi,tbo->io", both, error), "move": (seen - moves) / len(rows)}
            back = error @ self.parts["out"].T
            self._slopes("f", batch, kept, back[:, :, : self.HIDDEN], slopes)
            self._slopes("b", batch[:, ::-1], kept_back, back[::-1, :, self.HIDDEN: -1], slopes)
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.parts[k] = self.parts[k] + 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        self.trained = True
        return self

    def decode(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of whole stretches, from the scores of their overlapping windows."""
        if not parts:
            return []
        lengths = np.array([len(p) for p in parts])
        counts = np.maximum(1, -(-(lengths - WIDTH) // STRIDE) + 1)
        windows = np.zeros((counts.sum(), WIDTH), np.uint8)
        at = np.r_[0, np.cumsum(counts)]
        for part, first, count in zip(parts, at, counts, strict=False):
            whole = np.zeros((count - 1) * STRIDE + WIDTH, np.uint8)
            whole[: len(part)] = part
            windows[first: first + count] = np.lib.stride_tricks.sliding_window_view(whole, WIDTH)[::STRIDE]
        scores = np.concatenate([self.scores(windows[i: i + 512])[0] for i in range(0, len(windows), 512)])
        centre = np.minimum(np.arange(1, WIDTH + 1), np.arange(WIDTH, 0, -1))[:, None]
        move, out = self.parts["move"], []
        for part, first, count in zip(parts, at, counts, strict=False):
            total, weight = np.zeros(((count - 1) * STRIDE + WIDTH, len(KINDS) + 1)), np.zeros(((count - 1) * STRIDE + WIDTH, 1))
            for k in range(count):
                total[k * STRIDE: k * STRIDE + WIDTH] += scores[first + k] * centre
                weight[k * STRIDE: k * STRIDE + WIDTH] += centre
            local = (total / weight)[: len(part)]
            best, came = local[0], np.zeros((len(part), len(KINDS) + 1), int)
            for t in range(1, len(part)):
                ways = best[:, None] + move
                came[t] = ways.argmax(0)
                best = ways.max(0) + local[t]
            labels = np.zeros(len(part), int)
            labels[-1] = best.argmax()
            for t in range(len(part) - 1, 0, -1):
                labels[t - 1] = came[t, labels[t]]
            out.append(labels)
        return out


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a labelled run is a whole token with what its kind cannot lack."""
    inside = text[start:end]
    digits = sum(c in "0123456789" for c in inside)
    apart = not (text[start - 1: start].isalnum() and start > 0) and not text[end: end + 1].isalnum()
    return apart and {"email": "@" in inside[1:-1], "ip": digits >= 4 and inside.count(".") == 3,
                      "card": 13 <= digits <= 19, "phone": 8 <= digits <= 15}[kind]


def fit_tagger(docs: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Train on the windows of at most ``sample`` rows of ``docs`` (``doc_id``, ``text``)."""
    bound_batches(docs.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            windows, labels = [], []
            for text in filter(None, batch.column("text").to_pylist()):
                parts = stretches(text)
                truth = np.zeros(len(text) + WIDTH if parts else 0, np.uint8)
                for kind, a, b in reversed(pattern_spans(text)) if parts else ():
                    truth[a:b] = 1 + KINDS.index(kind)
                for a, b in parts:
                    for start in range(a, max(a + 1, b - STRIDE), STRIDE):
                        windows.append(codes(text[start: start + WIDTH]).tobytes().ljust(WIDTH, b"\0"))
                        labels.append(truth[start: start + WIDTH].tobytes())
            yield pa.record_batch([pa.array(windows, pa.binary()), pa.array(labels, pa.binary())], ["window", "labels"])

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id").select("text").mapInArrow(label, "window binary, labels binary")
            .distinct().orderBy(F.xxhash64("window", "labels")).limit(WINDOWS).collect())
    data, labels = (np.frombuffer(b"".join(bytes(r[i]) for r in rows), np.uint8).reshape(-1, WIDTH) for i in range(2))
    return Tagger().fit(data, labels)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal`` to ``docs``: an array of ``kind, start, end, by_pattern`` by kind, then start.

    Positions count code points of the whole ``text``, ends exclusive.  The model adds runs that
    touch no pattern's finding.  A null or empty text has none.  All rows and other columns stay.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("personal")
    kind_ = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [[(*s, True) for s in pattern_spans(t)] for t in texts]
            parts = [(i, a, b) for i, t in enumerate(texts) for a, b in stretches(t)] if tagger.trained else []
            for (i, a, _), labels in zip(parts, tagger.decode([codes(texts[i][a:b]) for i, a, b in parts]), strict=True):
                cuts = np.r_[0, np.flatnonzero(np.diff(labels)) + 1, len(labels)]
                for s, e in zip((cuts[:-1] + a).tolist(), (cuts[1:] + a).tolist(), strict=True):
                    if (label := labels[s - a]) and not any(x < e and s < y for _, x, y, _ in found[i]):
                        inside = texts[i][s:e]
                        s, e = s + len(inside) - len(inside.lstrip()), e - len(inside) + len(inside.rstrip())
                        if _plausible(KINDS[label - 1], texts[i], s, e):
                            found[i].append((KINDS[label - 1], s, e, False))
            rows = [[dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))] for spans in found]
            yield pa.record_batch([*batch.columns, pa.array(rows, kind_)], [*batch.schema.names, "personal"])

    return docs.mapInArrow(run, extended(docs.schema, "personal array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"))


def redacted(text: str | Column, spans: str) -> Column:
    """A text with every span of an array column replaced by its kind in angle brackets."""
    text = F.col(text) if isinstance(text, str) else text
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))
    done = F.reduce(ordered, start, lambda state, s: F.when(s["end"] <= state["at"], state).otherwise(F.struct(
        F.concat(state["text"], F.substring(text, state["at"].cast("int") + 1, F.greatest(s["start"] - state["at"], F.lit(0)).cast("int")),
                 F.lit("<"), s["kind"], F.lit(">")).alias("text"), s["end"].alias("at"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, counted by pattern and listed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_tagger(docs)).drop("text").withColumn("base", F.filter("personal", lambda s: s["by_pattern"]))
    return found.select("doc_id", *span_counts("base", KINDS), F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("personal").alias("spans"))
