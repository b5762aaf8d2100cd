"""Exact Jaccard join of whole documents on word shingles, by PartEnum signatures.

A document's set holds its distinct five-word shingles.  Two documents link when
their sets' similarity is at least 0.8, so their symmetric difference is at most a
ninth of their joint size.  In every size band the shingle domain is divided into
groups of three parts, and each set signs every choice of two parts of each group.
Whatever the few differences hit, similar sets share a known least number of
signatures.  A set that shares fewer has no partner; the others meet through the
signatures that this bound cannot spare.  Sets that meet but differ in more places of a small
sketch than similar sets can are told apart at once; the whole sets of the others are then compared.
No link is estimated and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, lists
from moodmap.llm.components import components
from moodmap.llm.shingles import mix, shingle_sets
from moodmap.session import shared_dir

#: Size bands end at these set sizes, each about 1.7 times the one before.
BAND_ENDS = np.unique((4 * 1.7 ** np.arange(60)).astype(np.int64))
#: Signatures that one task gathers before it hands them to the shuffle.
FLUSH = 1 << 18
#: Distinct sets that a task remembers having signed, so that copies are signed once.
SIGNED = 100_000
#: Bytes of text whose signatures one shuffle partition takes.
PART_BYTES = 12 << 20
#: Shingles compared together in one task; larger groups are compared block by block.
BLOCK_SHINGLES = 4_000_000
#: Shingles that a set is compared with at once.
COMPARED = 1_000_000
#: Sets that share a signature are told apart by sketches up to this many; more are all compared whole.
SKETCHED = 20_000
#: Up to this many ids (16 bytes each) are sent to every executor to pick texts.
BROADCAST_IDS = 1_000_000


def _groups(end: np.ndarray) -> np.ndarray:
    """First-level groups of a band whose largest set has ``end`` shingles."""
    return np.ceil(2 * end // 9 / 1.85).astype(np.int64) + 2


def _shared_at_least(size: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Signatures that a set shares with any similar set of its band.

    A group without a difference shares three signatures, one with differences in a
    single part shares one, so the first difference in a group costs two and the
    second one more.
    """
    groups = _groups(end)
    apart = (size + np.minimum(end, size * 5 // 4)) // 9
    return np.where(apart <= groups, 3 * groups - 2 * apart, 2 * groups - apart)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of non-empty sets: (signature, entry) and, by entry, (set index, least shared).

    An entry is a set in one band.  A set near the end of its band also enters the next one.
    """
    size = np.array([len(s) for s in sets], np.int64)
    own = np.searchsorted(BAND_ENDS, size)
    spill = size * 5 // 4 > BAND_ENDS[own]
    which = np.r_[np.arange(len(sets)), np.flatnonzero(spill)]
    band = np.r_[own, own[spill] + 1]
    end = BAND_ENDS[band]
    some = (size[which] + np.minimum(end, size[which] * 5 // 4)) // 9 > 0  # else only equal sets link
    which, band, end = which[some], band[some], end[some]
    if not len(which):
        return np.zeros(0, np.uint64), which, which, which
    groups = _groups(end)
    starts = np.r_[0, np.cumsum(groups)]
    parts = np.zeros(3 * starts[-1], np.uint64)
    lengths = size[which]
    flat = np.concatenate([sets[i] for i in which])
    entry = np.repeat(np.arange(len(which)), lengths)
    spread = mix(flat + np.uint64(0x51ED2701))
    slot = ((spread >> np.uint64(32)) * (3 * groups[entry]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    np.add.at(parts, 3 * starts[entry] + slot, spread)
    parts = parts.reshape(-1, 3)
    owner = np.repeat(np.arange(len(which)), groups)
    place = (np.arange(len(owner)) - starts[owner]) * 3 + band[owner] * 2**40
    left = parts.sum(1, dtype=np.uint64)[:, None] - parts
    signed = mix(mix(left + np.uint64(1)) + (place[:, None] + np.arange(3)).astype(np.uint64)) >> np.uint64(1)
    signed |= (left == 0).astype(np.uint64) << np.uint64(63)  # choices of empty parts sort last
    return signed.ravel(), np.repeat(owner, 3), which, _shared_at_least(size[which], end)


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal keys."""
    return int(mix(mix(shingles ^ np.uint64(0x2545F491)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """Whether each of some bits, at least two a shingle, is hit by an odd number of shingles.

    Two sets' sketches differ in no more bits than the sets do in shingles.
    """
    width = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    hits = np.bincount((mix(shingles) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((hits & 1).astype(np.uint8), bitorder="little").tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_key(s), sketch(s)) if len(s) else (0, None, None) for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch([batch.column("doc_id"), *[pa.array([f[i] for f in found], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.binary()))]], ["doc_id", "n_shingles", "node", "sketch"])


def _sign(parts: int):
    """Signatures of each distinct set, packed by the shuffle partition that will match them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        seen: set[int] = set()
        count = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, count
            signed = np.concatenate([h[0] for h in held])
            offsets = np.cumsum([0] + [len(h[2]) for h in held])
            owner = np.concatenate([h[1] + o for h, o in zip(held, offsets, strict=False)])
            nodes, least = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
            part = (signed % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            signed, owner = signed[order], owner[order]
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows: list[tuple] = []
            for p in np.flatnonzero(np.diff(edges)):
                own, index = np.unique(owner[edges[p]: edges[p + 1]], return_inverse=True)
                rows.append((int(p), signed[edges[p]: edges[p + 1]].tobytes(), index.astype(np.uint32).tobytes(),
                             own, nodes[own].tobytes(), least[own].astype(np.int32).tobytes()))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32())] + [
                pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 4, 5)],
                ["part", "signed", "owner", "nodes", "least"])
            held, count = [], 0

        def take(sets: list[np.ndarray], keys: list[int]) -> None:
            nonlocal count
            signed, owner, which, least = signatures(sets)
            if len(signed):
                held.append((signed, owner, np.array(keys, np.int64)[which], least))
                count += len(signed)

        for batch in batches:
            sets, keys, size = [], [], 0
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    if len(seen) >= SIGNED:
                        seen.clear()
                    seen.add(key)
                    sets.append(shingles)
                    keys.append(key)
                    size += len(shingles)
                if size > FLUSH // 2:
                    take(sets, keys)
                    sets, keys, size = [], [], 0
                    if count > FLUSH:
                        yield from flush()
            if sets:
                take(sets, keys)
        if count:
            yield from flush()

    return run


def _match(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Signatures of this partition that two different sets share, packed by the partition that will gather the set's.

    Only the first holder of each signature is remembered, so a very common one takes
    no more memory than a rare one.
    """
    known = np.zeros(0, np.uint64)
    first = np.zeros((0, 2), np.int64)
    told = np.zeros(0, bool)

    def match(signed, node, least):
        nonlocal known, first, told
        order = np.argsort(signed, kind="stable")
        signed, node, least = signed[order], node[order], least[order]
        start = np.r_[True, signed[1:] != signed[:-1]]
        run = np.cumsum(start) - 1
        values, heads = signed[start], np.stack([node[start], least[start]], 1)
        at = np.searchsorted(known, values)
        old = np.zeros(len(values), bool)
        if len(known):
            old = known[np.minimum(at, len(known) - 1)] == values
            heads[old] = first[at[old]]
        other = node != heads[run, 0]
        shared = np.zeros(len(values), bool)
        shared[run[other]] = True
        was_told = np.zeros(len(values), bool)
        was_told[old] = told[at[old]]
        late = shared & ~was_told
        out = (np.r_[signed[other], values[late]], np.r_[node[other], heads[late, 0]], np.r_[least[other], heads[late, 1]])
        if len(known):
            told[at[old]] |= shared[old]
        new = ~old
        merged = np.argsort(np.r_[known, values[new]], kind="stable")
        known = np.r_[known, values[new]][merged]
        first = np.r_[first, heads[new]][merged]
        told = np.r_[told, shared[new]][merged]
        return out

    def pack(out):
        part = out[1] % parts
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(edges))
        return pa.record_batch([pa.array(full.astype(np.int32))] + [
            pa.array([column[order[edges[p]: edges[p + 1]]].tobytes() for p in full], pa.binary()) for column in out],
            ["part", "signed", "node", "least"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns[1:], strict=True):
            signed, owner, nodes, least = (value.as_py() for value in row)
            owner = np.frombuffer(owner, np.uint32)
            held.append((np.frombuffer(signed, np.uint64), np.frombuffer(nodes, np.int64)[owner],
                         np.frombuffer(least, np.int32)[owner].astype(np.int64)))
            size += len(owner)
            if size > FLUSH:
                yield pack(match(*map(np.concatenate, zip(*held, strict=True))))
                held, size = [], 0
    if held:
        yield pack(match(*map(np.concatenate, zip(*held, strict=True))))


def _spare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set that shares enough signatures, those that suffice to meet every similar set.

    These are all but (least - 1) of them, in one order for all sets.
    """
    held = [[np.frombuffer(b"".join(column.to_pylist()), kind) for column, kind in zip(
        batch.columns[1:], (np.uint64, np.int64, np.int64), strict=True)] for batch in batches]
    if not held:
        return
    signed, node, least = map(np.concatenate, zip(*held, strict=True))
    order = np.lexsort((signed, least, node))
    signed, node, least = signed[order], node[order], least[order]
    other = np.r_[True, (node[1:] != node[:-1]) | (least[1:] != least[:-1])]
    # copies that several tasks signed share theirs more than once
    new = other | np.r_[True, signed[1:] != signed[:-1]]
    signed, node, least, other = signed[new], node[new], least[new], other[new]
    starts = np.flatnonzero(other)
    sizes = np.diff(np.r_[starts, len(node)])
    kept = np.maximum(sizes - least[starts] + 1, 0)
    some = np.flatnonzero(kept)
    for few in np.split(some, np.flatnonzero(np.diff(np.cumsum(kept[some]) // FLUSH)) + 1):
        yield pa.record_batch([pa.array(node[starts[few]]), lists(signed[_runs(starts[few], kept[few])].astype(np.int64), kept[few])],
                              ["node", "signed"])


def _alike(nodes: np.ndarray, sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """For each set the first one that sketches connect it to, itself included."""
    width = min(map(len, sketches)) // 8
    # a wide sketch folds into a narrower one
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])
    root, open_ = nodes.copy(), np.arange(len(nodes))
    while len(open_):
        start, open_ = open_[0], open_[1:]
        queue = [start]
        while queue and len(open_):
            at = queue.pop()
            apart = np.bitwise_count(bits[open_] ^ bits[at]).sum(1, dtype=np.int64)
            size = sizes[open_]
            hit = (9 * apart <= size + sizes[at]) & (5 * size >= 4 * sizes[at]) & (4 * size <= 5 * sizes[at])
            root[open_[hit]] = nodes[start]
            queue.extend(open_[hit].tolist())
            open_ = open_[~hit]
    return root


def _tell_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges among sets that share a signature and may be similar; rows arrive in order of signatures."""

    def edges(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        signed, nodes, sizes = (table.column(name).to_numpy() for name in ("signed", "node", "n_shingles"))
        sketches = table.column("sketch").to_pylist()
        cuts = np.r_[0, np.flatnonzero(np.diff(signed)) + 1, len(signed)].tolist()
        root = np.concatenate([_alike(nodes[a:b], sizes[a:b], sketches[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])
        linked = root != nodes
        return pa.record_batch([pa.array(nodes[linked]), pa.array(root[linked])], ["node", "first"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        signed = batch.column("signed").to_numpy()
        last = int(np.searchsorted(signed, signed[-1]))
        if last or (held and held[-1].column("signed")[-1].as_py() != signed[-1]):
            yield edges([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield edges(held)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Meetings:
    """Which sets share a signature."""

    def __init__(self, signed: list[np.ndarray]) -> None:
        self.ends = np.cumsum([len(s) for s in signed])
        self.begins = self.ends - [len(s) for s in signed]
        self.signs = np.unique(np.concatenate(signed), return_inverse=True)[1]
        self.sizes = np.bincount(self.signs)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.holders = np.repeat(np.arange(len(signed)), self.ends - self.begins)[np.argsort(self.signs, kind="stable")]

    def effort(self, at: int) -> int:
        return int(self.sizes[self.signs[self.begins[at]: self.ends[at]]].sum())

    def of(self, at: int, open_: np.ndarray) -> np.ndarray:
        """The open sets that meet a set."""
        own = self.signs[self.begins[at]: self.ends[at]]
        met = np.zeros(len(open_), bool)
        met[self.holders[_runs(self.starts[own], self.sizes[own])]] = True
        return np.flatnonzero(met & open_)


def link_forest(sets: list[np.ndarray], signed: list[np.ndarray] | None = None) -> np.ndarray:
    """For each set the index of the first set it is connected to by links, itself included.

    With ``signed``, signatures of which similar sets share at least one, a set is compared with those
    it meets, or with all that have no group yet where that is less work, as among many near copies.
    """
    root = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets], np.int64)
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, int)
    begins = np.cumsum(sizes) - sizes
    mark = np.zeros(ids.max(initial=-1) + 1, np.int32)
    meetings = _Meetings(signed) if signed else None
    open_, left = np.ones(len(sets), bool), int(sizes.sum())
    for start in range(len(sets)):
        if not open_[start]:
            continue
        root[start], open_[start], left = start, False, left - int(sizes[start])
        queue = [start]
        while queue and left:
            at = queue.pop()
            near = meetings.of(at, open_) if meetings and meetings.effort(at) < left else np.flatnonzero(open_)
            near = near[(5 * sizes[near] >= 4 * sizes[at]) & (4 * sizes[near] <= 5 * sizes[at])]
            mine = ids[begins[at]: begins[at] + sizes[at]]
            mark[mine] = 1
            for some in np.split(near, np.flatnonzero(np.diff(np.cumsum(sizes[near]) // COMPARED)) + 1):
                if len(some):
                    both = np.add.reduceat(mark[ids[_runs(begins[some], sizes[some])]], np.cumsum(sizes[some]) - sizes[some])
                    hit = some[100 * both >= 80 * (sizes[at] + sizes[some] - both)]
                    root[hit], open_[hit], left = start, False, left - int(sizes[hit].sum())
                    queue.extend(hit.tolist())
            mark[mine] = 0
    return root


def _compare(table: pa.Table) -> pa.Table:
    """Links among the sets of a group, whose rows hold either a set or some of its signatures."""
    signed: dict[int, list[np.ndarray]] = {}
    with_signatures = table.filter(table.column("signed").is_valid())
    for node, some in zip(with_signatures.column("node").to_pylist(), with_signatures.column("signed"), strict=True):
        signed.setdefault(node, []).append(some.values.to_numpy())
    table = table.filter(table.column("shingles").is_valid())
    nodes = table.column("node").to_numpy()
    root = link_forest([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()],
                       [np.concatenate(signed[node]) for node in nodes.tolist()])
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"src": nodes[linked], "dst": nodes[root[linked]]})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in place of texts; another text under a repeated id is not the set that was asked for."""
    for batch in batches:
        shingles = pa.array([s.tobytes() if len(s) and set_key(s) == node else None for s, node in zip(
            shingle_sets(batch.column("text")), batch.column("node").to_pylist(), strict=True)], pa.binary())
        batch = batch.drop_columns(["text"])
        yield pa.record_batch([*batch.columns, shingles], [*batch.schema.names, "shingles"]).filter(shingles.is_valid())


def _candidates(signed: DataFrame, described: DataFrame, parts: int) -> DataFrame:
    """Edges that connect all similar sets, and few others, from the signatures by which sets meet."""
    meeting = signed.select("node", F.explode("signed").alias("signed"))
    # near copies share many signatures; those with the same holders tell the same
    holders = (meeting.groupBy("signed").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"),
                                             F.bit_xor(F.xxhash64("node")).alias("all")).where("first != last")
               .groupBy("first", "last", "n", "all").agg(F.min("signed").alias("signed")).select("signed", "first", "n").checkpoint())
    sketches = described.where("node IS NOT NULL").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    few = meeting.join(holders.where(F.col("n") <= SKETCHED).select("signed"), "signed").join(sketches, "node")
    many = meeting.join(holders.where(F.col("n") > SKETCHED), "signed").select("node", "first")
    return (few.select("signed", "node", "n_shingles", "sketch").repartition(parts, "signed").sortWithinPartitions("signed")
            .mapInArrow(_tell_apart, "node long, first long").union(many))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links of similarity 0.8 or
    more, the row itself included.  A null, empty or blank text has no shingles and
    links with nothing.  A text of fewer than five words is one shingle.  Exact copies
    share one set, which is compared once.  A repeated ``doc_id`` keeps its rows, each with
    its own text.  A text that only rows without a ``doc_id`` hold links with its exact copies
    alone; such rows get the smallest id of their component, or null.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("doc_id", "text")
    described = docs.mapInArrow(_describe, "doc_id long, n_shingles long, node long, sketch binary").checkpoint()
    bytes_ = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), bytes_ // PART_BYTES + 1)

    signed = (docs.mapInArrow(_sign(parts), "part int, signed binary, owner binary, nodes binary, least binary")
              .repartition(parts, "part")
              .mapInArrow(lambda batches: _match(batches, parts), "part int, signed binary, node binary, least binary")
              .repartition(parts, "part").mapInArrow(_spare, "node long, signed array<long>").checkpoint())
    clusters = components(_candidates(signed, described, parts)).checkpoint()

    picked = (described.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
              .join(clusters, "node"))
    sizes = clusters.join(described.select("node", "n_shingles").distinct(), "node").groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    picked = (picked.join(sizes, "component")
              .select("doc_id", "node", "component", "blocks", F.expr("int(pmod(xxhash64(node), blocks))").alias("block")).checkpoint())
    small = picked.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(picked) if small else picked, "doc_id")
    sets = texts.mapInArrow(_sets, "doc_id long, node long, component long, blocks int, block int, shingles binary")
    met = signed.join(picked, "node").select("component", "node", "blocks", "block", F.lit(None).cast("binary").alias("shingles"), "signed")
    edges = (sets.select("component", "node", "blocks", "block", "shingles", F.lit(None).cast("array<long>").alias("signed")).union(met)
             .select("component", "node", "shingles", "signed", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "node", "shingles", "signed")
             .groupBy("component", "a", "b").applyInArrow(_compare, "src long, dst long"))
    links = components(edges)

    named = described.join(links, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = named.where("node IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every near-duplicate group.

    Rows with a null ``doc_id`` stay.  The ids to drop are broadcast if they are few.
    """
    copies = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
