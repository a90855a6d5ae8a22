"""Near-duplicate documents by fast similarity sketching.

A text is the set of its distinct word shingles, and two texts are linked when
their sets share at least ``percent`` of what either holds. Only texts with
equal sets or a confirmed link share a component.

1. Each set gets a sketch of 128 coordinates. In every round all shingles are
   thrown into random places, and a place keeps the smallest value of the first
   round that reached it. After as many rounds as places, each further round
   serves one place, so all of them fill, even for a single shingle. Two
   sketches agree in a coordinate with the probability of the sets' similarity,
   and the number of agreements strays less than that of independent draws.
2. Sketches are filed under bands of four coordinates. Sets of similarity 0.8
   miss each other in all 32 bands once in 20 million times. Sets under one key
   whose sketches agree too rarely for a link are told apart again. The rest
   form families.
3. Within a family, links are confirmed on the full sets, which are taken from
   the texts again, only for families.

Equal sets are one set from the start, so exact copies cost nothing, however
many there are. Keys and families with many sets are dealt in chunks, and pairs
of chunks are compared in separate tasks. What leaves a comparison is one link
from each set to the first it was found connected to, not every pair.

Shingles are compared by 64-bit numbers. Null texts and texts without words
have empty sets and are linked with nothing. Repeated ids stay separate rows;
null ids count only where no other id is in the component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .components import component_roots

PLACES = 128
BAND = 4
EMPTY = np.uint64(2 ** 64 - 1)
ROUNDS = np.random.default_rng(7).integers(0, 2 ** 64, 2 * PLACES, np.uint64)
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
# Sets of one key, and shingles of one family, that meet in one comparison: two chunks of about this many.
CHUNK_SETS = 1024
CHUNK_SHINGLES = 1 << 19
# Rows and shingles handed to a task at once.
LOT_SETS = 1 << 10
LOT_SHINGLES = 1 << 19


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * MIXER
    numbers = (numbers ^ (numbers >> np.uint64(32))) * MIXER
    return numbers ^ (numbers >> np.uint64(32))


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted numbers of the text's distinct shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()  # bytes: only A to Z change, and only ASCII blanks part words
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    numbers = np.full(len(words) - size + 1 if words else 0, size, np.uint64)
    for i in range(size):
        numbers = numbers * FACTOR + codes[i:i + len(numbers)]
    return np.unique(mixed(numbers))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each place the smallest value of the first round that reached it, the round in the upper bits."""
    places = np.full(PLACES, EMPTY)
    at_once = -(-4 * PLACES // len(shingles))  # small sets take many rounds, here in one go
    for begin in range(0, 2 * PLACES, at_once):
        rounds = np.arange(begin, min(begin + at_once, 2 * PLACES), dtype=np.uint64)[:, None]
        thrown = mixed(shingles[None, :] + ROUNDS[rounds.astype(int)])
        place = np.where(rounds < PLACES, thrown % np.uint64(PLACES), rounds % np.uint64(PLACES))
        np.minimum.at(places, place.ravel(), ((rounds << np.uint64(55)) | (thrown >> np.uint64(9))).ravel())
        if places.max() < EMPTY:
            break
    return places


def band_keys(places: np.ndarray) -> np.ndarray:
    keys = np.arange(PLACES // BAND, dtype=np.uint64)
    for column in places.reshape(-1, BAND).T:
        keys = keys * FACTOR + mixed(column)
    return mixed(keys).view(np.int64)


def sketch_column(text_column: str, shingle: int):
    """Size and digest of a text's set, its band keys, and one byte for each coordinate of its sketch."""
    names = ["size", "digest", "keys", "marks"]

    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text.as_py(), shingle)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                places = sketch(shingles)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(places),
                             (mixed(places) >> np.uint64(56)).astype(np.uint8).tobytes()))
            types = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
            yield pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

    return F.arrow_udf(sketched, "struct<size:bigint,digest:binary,keys:array<bigint>,marks:binary>")(text_column)


def set_column(text_column: str, digest_column: str, shingle: int):
    """Shingles of a text's set, null unless the set has the expected digest."""
    def sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digests in batches:
            found = (shingle_set(text.as_py(), shingle).tobytes() for text in texts)
            yield pa.array([shingles if xxhash.xxh3_128_digest(shingles) == digest.as_py() else None
                            for shingles, digest in zip(found, digests, strict=True)], pa.binary())

    return F.arrow_udf(sets, "binary")(text_column, digest_column)


def in_lots(members: DataFrame, group: str, weight: str, chunk: int, lot: int) -> DataFrame:
    """``members`` once for each comparison they take part in, with columns ``meeting`` and ``lot``.

    ``members`` has the group's whole weight in the column ``whole``. A chunk
    is a hash class of a group's nodes; each pair of chunks meets once.
    """
    # One number: the weight of all comparisons, which decides into how many lots they are dealt.
    chunked = members.withColumn("chunks", F.ceil(F.col("whole") / chunk))
    total = chunked.agg(F.sum(F.col(weight) * F.col("chunks"))).first()[0] or 0
    own = "pmod(xxhash64(node), chunks)"
    return chunked.withColumn("meeting", F.expr(
        f"explode(transform(sequence(0L, chunks - 1), c -> xxhash64({group}, least(c, {own}), greatest(c, {own}))))")) \
        .withColumn("lot", F.pmod("meeting", F.lit(-(-int(total) // lot) or 1)))


def first_connected(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the first one that links lead to."""
    first = np.arange(count)
    while True:
        before = first.copy()
        least = np.minimum(first[left], first[right])
        np.minimum.at(first, left, least)
        np.minimum.at(first, right, least)
        first = first[first]
        if np.array_equal(first, before):
            return first


def _link_sketches(least_agreeing: int):
    def link(lot: pa.Table) -> pa.Table:
        """All meetings of the lot at once: each sketch with the next one of its meeting, then with the one after that."""
        lot = lot.sort_by("meeting")
        meeting, node = lot["meeting"].to_numpy(), lot["node"].to_numpy()
        marks = np.frombuffer(b"".join(lot["marks"].to_pylist()), np.uint8).reshape(-1, PLACES)
        found, rest = [np.empty((2, 0), int)], np.arange(len(node))
        for step in range(1, len(node)):
            rest = rest[rest + step < len(node)]
            rest = rest[meeting[rest] == meeting[rest + step]]
            if not len(rest):
                break
            near = rest[np.count_nonzero(marks[rest] == marks[rest + step], axis=1) >= least_agreeing]
            found.append(np.stack([near, near + step]))
        first = first_connected(len(node), *np.concatenate(found, axis=1))
        linked = np.flatnonzero(node != node[first])
        return pa.table({"a": node[linked], "b": node[first[linked]]})

    return link


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(place, first place) for each set that is connected to an earlier one by links of at least ``percent``.

    Starting from the first set left, everything linked with it is taken out
    of the rest, then everything linked with those, and so on.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    present = np.zeros(numbers.max() + 1, bool)
    rest, reached, root = np.arange(len(sets)), [], 0
    while len(rest):
        if reached:
            at = reached.pop()
            present[own[at]] = True
            shared = np.add.reduceat(present[numbers], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            present[own[at]] = False
            taken = 100 * shared >= percent * (sizes[rest] + sizes[at] - shared)
            yield from ((int(place), root) for place in rest[taken])
        else:
            taken = np.arange(len(rest)) == 0
            root = int(rest[0])
        reached.extend(rest[taken])
        if taken.any():
            numbers = numbers[np.repeat(~taken, sizes[rest])]
            rest = rest[~taken]


def _link_sets(percent: int):
    def link(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("meeting")
        meeting, node = lot["meeting"].to_numpy(), lot["node"].to_numpy()
        sets = [np.frombuffer(shingles.as_py(), np.uint64) for shingles in lot["shingles"]]
        edges = [*np.flatnonzero(np.diff(meeting, prepend=meeting[0] - 1)), len(node)]
        links = [(node[begin + place], node[begin + first]) for begin, end in zip(edges, edges[1:])
                 for place, first in linked_sets(sets[begin:end], percent)]
        return pa.table({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate("ab")})

    return link


def candidate_families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, family): sets that may be linked, directly or through others."""
    similarity = percent / 100
    # Seven standard deviations below what sets of just this similarity agree in.
    least_agreeing = int(PLACES * similarity - 7 * (PLACES * similarity * (1 - similarity)) ** 0.5)
    filed = materialize(sets.select("node", F.explode("keys").alias("key")), "band-keys")
    shared = filed.groupBy("key").agg(F.count("*").alias("whole")).where("whole > 1")
    members = materialize(filed.join(shared, "key").withColumn("one", F.lit(1)), "shared-keys")
    dealt = in_lots(members, "key", "one", CHUNK_SETS, LOT_SETS).select("lot", "meeting", "node").join(sets.select("node", "marks"), "node")
    links = dealt.groupBy("lot").applyInArrow(_link_sketches(least_agreeing), "a long, b long").distinct()
    roots = component_roots(links, "a", "b").toDF("node", "family")
    return roots.union(roots.select("family", "family").distinct())


def link_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4,
                     percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id, the smallest id it is connected to."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100: sets that share less may miss each other in all bands")
    read = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = materialize(read.select("id", sketch_column("text", shingle).alias("s")).select("id", "s.*"), "sketches")
    sets = materialize(marked.where("size > 0").groupBy("digest").agg(
        F.min("id").alias("least"), *(F.any_value(c).alias(c) for c in ("size", "keys", "marks")))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    families = materialize(candidate_families(sets, percent).join(sets.select("node", "digest", "least", "size"), "node"), "families")
    # Texts come back by id. Where ids repeat, the digest tells which text is meant. The list of families grows with
    # the corpus, so it is never broadcast.
    wanted = families.select("node", "digest", "least").hint("merge")
    texts = read.join(wanted, F.col("id").eqNullSafe(F.col("least")))
    shingles = texts.select("node", set_column("text", "digest", shingle).alias("shingles")) \
        .groupBy("node").agg(F.any_value("shingles", True).alias("shingles"))
    wholes = families.groupBy("family").agg(F.sum("size").alias("whole"))
    members = families.select("node", "family", "size").join(wholes, "family")
    dealt = in_lots(members, "family", "size", CHUNK_SHINGLES, LOT_SHINGLES).select("lot", "meeting", "node").join(shingles, "node")
    links = dealt.groupBy("lot").applyInArrow(_link_sets(percent), "a long, b long")

    rooted = sets.join(component_roots(links, "a", "b"), "node", "left").select("digest", "least", F.coalesce("root", "node").alias("root"))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(rooted.join(components, "root").select("digest", "component_id"), "components")
    return marked.join(named, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one of its component to keep."""
    return link_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet")) \
        .withColumn("kept", F.expr("doc_id = component_id"))
