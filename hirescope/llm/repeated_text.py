"""Removing long passages that an earlier document already holds.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. The strings are found with suffix arrays. To keep
equal strings together without comparing every shard with every other, the
text is cut by content:

1. Documents are stored in lots of about half a megabyte, so that every later step
   can name a piece of text by its lot and its number in it.
2. Each string of ``LENGTH`` bytes has an anchor, the ``GRAM`` bytes in it with
   the smallest hash. Neighbouring strings mostly share their anchor; such a
   run of strings is one stretch of text. Equal strings have equal anchors.
3. Only hashes of anchors and stretches are dealt to tasks, once per lot however
   often the lot repeats them. A stretch that an earlier document holds is
   covered whole. One bit per stretch goes back to say so. Others ask for the text
   of the first copy, where different stretches agree in the anchor and the bytes on
   its left or right. Every string around an anchor holds one of these sides in full,
   so that text without such a partner shares no string and is not moved.
4. Those texts are sent to shards by the anchor and that side, so that a frequent
   phrase with many surroundings spreads over many tasks. A shard sorts its
   suffixes by doubling the sorted depth of groups still tied (Larsson and
   Sadakane), and neighbours with ``LENGTH`` bytes in common are the same string.

Null and empty texts lose nothing. Rows with equal ids are not earlier than
each other; rows without id neither lose bytes nor cause others to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

LENGTH = 50
GRAM = 16
SIDE = (LENGTH - GRAM) // 2  # bytes beside an anchor that tell its surroundings apart
LOT_BYTES = 1 << 19  # text stored in one row; a longer document has a row of its own
SLICE_BYTES = 1 << 16  # text searched for anchors at once; its hashes fit a core's cache
LOTS_PER_DEAL = 32  # lots' worth of hashes judged at once
LEAST_DEALS = 256
SHARD_BYTES = 1 << 20  # stretches sorted at once, in about sixty times their size; those with the same surroundings stay together
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACE_BITS = np.uint64(31)


def _pack_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents joined into compressed lots."""
    ids, parts, size = [], [], 0

    def lot() -> pa.RecordBatch:
        data = b"".join(parts)
        return pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(pa.int64())), pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
            pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())], ["ids", "sizes", "data"])

    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            ids.append(i)
            parts.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
            size += len(parts[-1])
            if size >= LOT_BYTES:
                yield lot()
                ids, parts, size = [], [], 0
    if ids:
        yield lot()


def _words(data: bytes, first: int, last: int) -> np.ndarray:
    """The eight bytes from each place from ``first`` to before ``last`` on, as one number each."""
    return np.ndarray((last - first,), "<u8", data, first, (1,)).astype(np.uint64)


def _mixed(words: np.ndarray) -> np.ndarray:
    """Each number with its bits spread over all places; different numbers stay different."""
    words = words * SPREAD
    words ^= words >> np.uint64(32)
    words *= MIX
    words ^= words >> np.uint64(29)
    return words


def hash_stretches(data: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each stretch.

    A stretch has ``LENGTH`` to ``2 * LENGTH - GRAM`` bytes, so that the words from its
    begin and those up to its end hold all of them, whatever its length.
    """
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data, 0, (1,))
    hashes = (ends - begins).astype(np.uint64)
    half = range(0, LENGTH - 7, 8)
    for places in (*(begins + at for at in half), *(ends - 8 - at for at in half)):
        hashes = _mixed(hashes ^ _mixed(words[places]))
    return hashes


def stretches(data: bytes, bounds: np.ndarray, first: int, last: int) -> tuple[np.ndarray, ...]:
    """Stretches of the strings that start from ``first`` to before ``last`` in joined documents.

    Returns each one's document number, begin, end, place of the anchor, hash of the anchor, and
    short hashes of the bytes on its left and right, zero where no string holds that side.
    """
    hashes = _mixed(_words(data, first, last + LENGTH - 8))
    hashes = hashes[:-8] * MIX ^ hashes[8:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    # The leftmost of the smallest hashes: the choice depends on the string's bytes alone.
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    anchors = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    fresh = _changes(anchors)
    fresh[bounds[np.searchsorted(bounds, first):np.searchsorted(bounds, first + len(anchors))] - first] = True
    begins = np.flatnonzero(fresh)
    ends, anchors = np.append(begins[1:], len(anchors)) + first, anchors[begins]
    begins += first
    document = np.searchsorted(bounds, begins, "right") - 1
    ends = np.minimum(ends, bounds[document + 1] - LENGTH + 1)  # whole strings only
    inside = begins < ends
    document, begins, ends, anchors = document[inside], begins[inside], ends[inside] + LENGTH - 1, anchors[inside]
    left, right = side_bounds(begins, ends, anchors + first)
    short = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    before = np.where(left - begins >= LENGTH, short.take(anchors - GRAM, mode="clip"), np.uint32(0))
    after = np.where(ends - right >= LENGTH, short.take(anchors + GRAM, mode="clip"), np.uint32(0))
    return document, begins, ends, anchors + first, hashes[anchors], before, after


def side_bounds(begins: np.ndarray, ends: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings with ``SIDE`` bytes or more before the anchor end, and where those with fewer begin."""
    return np.minimum(ends, anchors + LENGTH - SIDE), np.maximum(begins, anchors - SIDE + 1)


@dataclass
class Lot:
    """A lot's documents and stretches; equal stretches form a group, numbered by anchor and content."""

    ids: list[int | None]
    data: bytes
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    group: np.ndarray  # of each stretch
    owner: np.ndarray  # id of each stretch's document
    first: np.ndarray  # of each group, the stretch with the smallest id
    anchor_hashes: np.ndarray  # of each group, ascending
    hashes: np.ndarray  # of each group
    before: np.ndarray  # of each group, a hash of the bytes on the anchor's left
    after: np.ndarray  # of each group, a hash of those on its right


def open_lot(ids: list[int | None], sizes: list[int], packed: bytes) -> Lot:
    bounds = np.cumsum([0, *sizes])
    data = pa.decompress(packed, int(bounds[-1]), "zstd", asbytes=True) if bounds[-1] else b""
    starts = range(0, len(data) - LENGTH + 1, SLICE_BYTES)
    found = [stretches(data, bounds, a, min(a + SLICE_BYTES, len(data) - LENGTH + 1)) for a in starts]
    none = np.empty(0, np.int64)
    nothing = (none, none, none, none, none.astype(np.uint64), none.astype(np.uint32), none.astype(np.uint32))
    columns = [np.concatenate(x) for x in zip(nothing, *found, strict=True)]
    known = np.array([i is not None for i in ids], bool)[columns[0]]
    document, begins, ends, anchors, anchor_hashes, before, after = (x[known] for x in columns)
    owner = np.array([i or 0 for i in ids], np.int64)[document]
    hashes = hash_stretches(data, begins, ends)
    order = np.lexsort((owner, hashes, anchor_hashes))
    fresh = _changes(anchor_hashes[order], hashes[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    first = order[fresh]
    return Lot(ids, data, bounds, begins, ends, anchors, group, owner, first, anchor_hashes[first], hashes[first], before[first], after[first])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return fresh


def _dealt(lot: Lot, deals: int) -> tuple[np.ndarray, np.ndarray]:
    """The deals that a lot's groups belong to, and where each deal's groups begin and the last ends."""
    deal = (lot.anchor_hashes >> np.uint64(32)) * np.uint64(deals) >> np.uint64(32)
    begins = np.flatnonzero(_changes(deal))
    return deal[begins].astype(np.int64), np.append(begins, len(deal))


def _deal_hashes(deals: int):
    """Hashes and smallest ids of each lot's groups, packed by deal."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lot = open_lot(*(batch[name][row].as_py() for name in ("ids", "sizes", "data")))
                names, cuts = _dealt(lot, deals)
                anchors, ids = lot.anchor_hashes.astype(np.uint32), lot.owner[lot.first]
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(names), pa.array([batch["lot"][row].as_py()] * len(names), pa.int64()),
                    pa.array([anchors[a:b].tobytes() for a, b in spans], pa.binary()),
                    *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (lot.hashes, lot.before, lot.after)),
                    # Byte by byte: the upper bytes of ids are mostly equal, and shuffles compress runs.
                    pa.array([ids[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in spans], pa.binary()),
                ], ["deal", "lot", "anchors", "hashes", "before", "after", "ids"])

    return dealt


def judge_hashes(anchors: np.ndarray, hashes: np.ndarray, before: np.ndarray, after: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Which stretches an earlier document holds, and of which the left and the right text must be compared with others."""
    order = np.lexsort((ids, hashes, anchors))
    fresh = _changes(anchors[order], hashes[order])
    first = order[fresh]  # of each different stretch, a copy with the smallest id
    stretch = np.empty(len(order), np.int64)
    stretch[order] = np.cumsum(fresh) - 1
    least = ids[first]
    earlier = ids > least[stretch]
    return [earlier, *(~earlier & _shared_sides(anchors[first], side[first], least)[stretch] for side in (before, after))]


def _shared_sides(anchors: np.ndarray, sides: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which stretches have their anchor and side in common with a stretch of another document."""
    shared = np.zeros(len(sides), bool)
    held = np.flatnonzero(sides)
    if len(held):
        key = anchors[held].astype(np.uint64) << np.uint64(32) | sides[held]
        order = np.argsort(key)
        fresh = _changes(key[order])
        begins, of_key = np.flatnonzero(fresh), ids[held[order]]
        # Different stretches of one document cannot cover each other.
        differ = np.minimum.reduceat(of_key, begins) < np.maximum.reduceat(of_key, begins)
        shared[held[order]] = differ[np.cumsum(fresh) - 1]
    return shared


def _judge_deal(table: pa.Table) -> pa.Table:
    """For each lot, bits that tell of its groups in this deal whether they are covered and which of their sides are wanted."""
    columns = [np.frombuffer(b"".join(table[name].to_pylist()), kind)
               for name, kind in (("anchors", np.uint32), ("hashes", np.uint64), ("before", np.uint32), ("after", np.uint32))]
    ids = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in table["ids"].to_pylist()]
    ends = np.cumsum([len(x) for x in ids])[:-1]
    bits = [[np.packbits(part).tobytes() for part in np.split(of_all, ends)] for of_all in judge_hashes(*columns, np.concatenate(ids))]
    return pa.table([table["lot"], table["deal"], *(pa.array(b, pa.binary()) for b in bits)], ["lot", "deal", "earlier", "left", "right"])


def _verdicts(lot: Lot, deals: int, answers: list[dict] | None, name: str) -> np.ndarray:
    """The bits called ``name`` of a lot's groups."""
    out = np.zeros(len(lot.first), bool)
    names, cuts = _dealt(lot, deals)
    for answer in answers or []:
        at = np.searchsorted(names, answer["deal"])
        out[cuts[at]:cuts[at + 1]] = np.unpackbits(np.frombuffer(answer[name], np.uint8), count=cuts[at + 1] - cuts[at])
    return out


def _send_texts(deals: int):
    """The wanted sides of stretches, each under a hash of the anchor and the bytes on that side."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lot = open_lot(*(batch[name][row].as_py() for name in ("ids", "sizes", "data")))
                answers, data, out = batch["answers"][row].as_py(), lot.data, []
                begins, ends, anchors, owners = (x[lot.first] for x in (lot.begins, lot.ends, lot.anchors, lot.owner))
                left, right = side_bounds(begins, ends, anchors)
                wanted = np.flatnonzero(_verdicts(lot, deals, answers, "left"))
                for group, begin, end, anchor, i in zip(wanted.tolist(), *(x[wanted].tolist() for x in (begins, left, anchors, owners)), strict=True):
                    out.append((xxhash.xxh3_64_intdigest(data[anchor - SIDE:anchor + GRAM]), group, 0, i, data[begin:end]))
                wanted = np.flatnonzero(_verdicts(lot, deals, answers, "right"))
                for group, begin, at, end, anchor, i in zip(
                        wanted.tolist(), *(x[wanted].tolist() for x in (begins, right, ends, anchors, owners)), strict=True):
                    out.append((xxhash.xxh3_64_intdigest(data[anchor:anchor + GRAM + SIDE], 1), group, at - begin, i, data[at:end]))
                around, groups, at, ids, contents = zip(*out, strict=True) if out else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array(around, np.uint64).view(np.int64)), pa.array([batch["lot"][row].as_py()] * len(out), pa.int64()),
                    pa.array(groups, pa.int32()), pa.array(at, pa.int32()), pa.array(ids, pa.int64()), pa.array(contents, pa.binary()),
                ], ["around", "lot", "group", "at", "id", "content"])

    return sent


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array ordered by the first ``depth`` bytes at least; ``data`` ends in ``depth`` spare bytes.

    Suffixes are sorted by eight bytes, then groups of ties by the rank of the
    suffix that follows the sorted part, which doubles the depth each time.
    """
    count = len(data) - depth
    words = np.lib.stride_tricks.sliding_window_view(data, 8)[:count].copy().view(">u8").ravel()
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    group = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    rank = np.zeros(count + depth, np.int64)
    rank[order] = group + 1
    done = 8
    while done < depth:
        tied = np.flatnonzero(~(fresh & np.concatenate([fresh[1:], [True]])))
        if not len(tied):
            break
        suffixes = order[tied]
        following = rank[suffixes + done]
        again = np.lexsort((following, group[tied]))
        order[tied] = suffixes[again]
        following, owner = following[again], group[tied]
        fresh[tied] |= np.concatenate([[True], (following[1:] != following[:-1]) | (owner[1:] != owner[:-1])])
        group = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
        rank[order] = group + 1
        done *= 2
    return order


def earliest_holders(contents: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each stretch, the smallest id among stretches that hold the string at each of its places."""
    data = np.frombuffer(b"".join(contents) + bytes(2 * LENGTH), np.uint8)
    ends = np.cumsum([len(c) for c in contents])
    order = sort_suffixes(data, 2 * LENGTH)
    owner = np.repeat(np.arange(len(contents)), [len(c) for c in contents])
    order = order[order + LENGTH <= ends[owner[order]]]  # whole strings only
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    common = np.ones(max(0, len(order) - 1), bool)
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        left = np.flatnonzero(common)
        common[left] = (words[order[left] + offset] == words[order[left + 1] + offset]).all(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], ~common]))[:len(order)]
    least = np.minimum.reduceat(ids[owner[order]], starts) if len(order) else ids[:0]
    holders = np.full(len(data), np.iinfo(np.int64).max)
    holders[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return [holders[end - len(c):end - LENGTH + 1] for c, end in zip(contents, ends, strict=True)]


def _compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places in each stretch whose string an earlier document holds; equal surroundings arrive together."""
    held: list[tuple] = []
    size = 0

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        least: dict[bytes, int] = {}  # sides of different stretches are often equal
        for row in rows:
            least[row[5]] = min(row[4], least.get(row[5], row[4]))
        found = earliest_holders(list(least), np.array(list(least.values()), np.int64)) if rows else []
        holders = dict(zip(least, found, strict=True))
        earlier = [(np.flatnonzero(holders[r[5]] < r[4]) + r[3]).astype(np.int32) for r in rows]
        found = [n for n, places in enumerate(earlier) if len(places)]
        return pa.RecordBatch.from_arrays([
            pa.array([rows[n][1] for n in found], pa.int64()), pa.array([rows[n][2] for n in found], pa.int32()),
            pa.array([earlier[n] for n in found], pa.list_(pa.int32()))], ["lot", "group", "places"])

    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("around", "lot", "group", "at", "id", "content")), strict=True):
            if size >= SHARD_BYTES and row[0] != held[-1][0]:
                yield compared(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
    yield compared(held)


def _cut(deals: int):
    """Take the covered strings out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lot = open_lot(*(batch[name][row].as_py() for name in ("ids", "sizes", "data")))
                change = np.zeros(len(lot.data) + 1, np.int64)
                least = lot.owner[lot.first][lot.group]
                whole = (lot.owner > least) | _verdicts(lot, deals, batch["answers"][row].as_py(), "earlier")[lot.group]
                np.add.at(change, lot.begins[whole], 1)
                np.add.at(change, lot.ends[whole], -1)
                places = {}
                for part in batch["parts"][row].as_py() or []:
                    places.setdefault(part["group"], []).extend(part["places"])
                some = np.flatnonzero(~whole & np.isin(lot.group, list(places)))
                for begin, group in zip(lot.begins[some].tolist(), lot.group[some].tolist(), strict=True):
                    at = begin + np.array(places[group])
                    np.add.at(change, at, 1)
                    np.add.at(change, at + LENGTH, -1)
                gone, data, out = np.cumsum(change[:-1]) > 0, np.frombuffer(lot.data, np.uint8), []
                for a, b in zip(lot.bounds[:-1], lot.bounds[1:], strict=True):
                    lost = gone[a:b]
                    out.append((b - a, int(lost.sum()), int(np.count_nonzero(lost & ~np.append(False, lost[:-1])[:b - a])), data[a:b][~lost].tobytes()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(lot.ids, pa.int64()), *(pa.array([o[i] for o in out], pa.int64()) for i in range(3)),
                    pa.array([hashlib.sha256(o[3]).hexdigest() for o in out]), pa.array([o[3] for o in out], pa.binary()),
                ], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return cut


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a job's shuffle files once the job has stored its result."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept, the bytes left.

    Ids must be whole numbers. The texts are stored in numbered lots and read
    from there several times: numbers made while reading could differ from one
    scan to the next.
    """
    lots = materialize(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                       .mapInArrow(_pack_lots, "ids array<long>, sizes array<long>, data binary")
                       .withColumn("lot", F.monotonically_increasing_id()), "text-lots")
    deals = max(LEAST_DEALS, lots.count() // LOTS_PER_DEAL)
    with _shuffles_dropped(docs.sparkSession):
        verdicts = lots.mapInArrow(_deal_hashes(deals), "deal long, lot long, anchors binary, hashes binary, before binary, after binary, ids binary") \
            .groupBy("deal").applyInArrow(_judge_deal, "lot long, deal long, earlier binary, left binary, right binary") \
            .groupBy("lot").agg(F.collect_list(F.struct("deal", "earlier", "left", "right")).alias("answers"))
        answers = materialize(verdicts, "stretch-verdicts")
        covered = lots.join(answers, "lot") \
            .mapInArrow(_send_texts(deals), "around long, lot long, group int, at int, id long, content binary") \
            .repartition("around").sortWithinPartitions("around") \
            .mapInArrow(_compare_shards, "lot long, group int, places array<int>") \
            .groupBy("lot").agg(F.collect_list(F.struct("group", "places")).alias("parts"))
        parts = materialize(covered, "covered-places")
    return lots.join(answers, "lot", "left").join(parts, "lot", "left") \
        .mapInArrow(_cut(deals), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary") \
        .withColumnRenamed("id", id_column)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document left after removing strings that earlier documents hold."""
    return remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
