"""Repeated passages against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirescope.llm import repeated_text


def brute_force(rows):
    """Expected (id, n_bytes, n_removed, n_spans, kept_sha256) of each row."""
    size, first = repeated_text.LENGTH, {}
    data = [(i, (text or "").encode()) for i, text in rows]
    for i, text in data:
        for at in range(len(text) - size + 1) if i is not None else ():
            string = text[at:at + size]
            first[string] = min(first.get(string, i), i)
    out = []
    for i, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - size + 1) if i is not None else ():
            if first[text[at:at + size]] < i:
                gone[at:at + size] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        out.append((i, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def made_up_documents():
    rng = random.Random(6)

    def word():
        return "".join(rng.choices("abcdeé", k=rng.randrange(2, 7)))

    passages = [" ".join(word() for _ in range(n)) for n in (9, 12, 15, 30, 80)]
    texts = [" ".join(rng.choice([word(), word(), word(), rng.choice(passages)]) for _ in range(rng.randrange(40))) for _ in range(80)]
    texts += [texts[3], texts[3], texts[5][:200], texts[5] + "!", "a" * 49, "a" * 50, "a" * 51, "a" * 300, "ab" * 60, "", None, None, passages[4][7:60]]
    rows = [(rng.randrange(60) if rng.random() < 0.9 else None, t) for t in texts]
    return rows + rows[:4]


@pytest.mark.parametrize("shard", [1 << 22, 2000])
def test_removed_bytes_equal_brute_force(spark, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = Counter(map(tuple, repeated_text.remove_repeated_passages(spark, str(tmp_path)).collect()))
    assert got == brute_force(rows)


def test_spans_stay_with_their_text_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    store = repeated_text.materialize

    def store_then_split_anew(df, name):
        stored = store(df, name)
        if name == "covered-places":
            spark.conf.set("spark.sql.files.minPartitionNum", 1)
            spark.conf.set("spark.sql.files.openCostInBytes", 0)
        return stored

    monkeypatch.setattr(repeated_text, "materialize", store_then_split_anew)
    try:
        got = Counter(map(tuple, repeated_text.remove_repeated_passages(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted():
    data = np.frombuffer(b"banana bandana " * 9 + bytes(100), np.uint8)
    order = repeated_text.sort_suffixes(data, 100)
    text = data.tobytes()
    assert [text[i:i + 100] for i in order] == sorted(text[i:i + 100] for i in range(len(data) - 100))


def test_lots_searched_in_slices_find_every_string(monkeypatch):
    texts = [text or "" for _, text in made_up_documents()]
    data = "".join(texts).encode()
    sizes = [len(text.encode()) for text in texts]
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 333)
    lot = repeated_text.open_lot(list(range(len(texts))), sizes, pa.compress(data, "zstd", asbytes=True))
    strings = [at for begin, end in zip(lot.begins, lot.ends, strict=True) for at in range(begin, end - repeated_text.LENGTH + 1)]
    assert strings == [at for end, size in zip(np.cumsum(sizes), sizes, strict=True)
                       for at in range(end - size, end - repeated_text.LENGTH + 1)]


def test_frequent_phrase_spreads_by_its_surroundings(spark):
    rng = random.Random(3)
    phrase = "the same sixteen letters and a few more"

    def noise():
        return "".join(rng.choices("abcdefgh ", k=60))

    rows = [(i, noise() + phrase + noise()) for i in range(400)]
    rows += [(400 + i, rows[i][1][20:110]) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, repeated_text.remove_repeated_text(docs).drop("kept").collect()))
    assert got == brute_force(rows)


def test_text_is_compared_only_where_a_side_of_the_anchor_is_shared():
    """Many texts with one phrase in common, of which two share a longer passage."""
    rng = random.Random(4)
    phrase, passage = "twenty letters of it,", "a longer passage on its left side, "

    def noise():
        return "".join(rng.choices("abcdefgh ", k=60))

    texts = [noise() + (passage if i in (20, 70) else noise()) + phrase + noise() for i in range(100)]
    lot = repeated_text.open_lot(list(range(100)), [len(t) for t in texts], pa.compress("".join(texts).encode(), "zstd", asbytes=True))
    _, left, right = repeated_text.judge_hashes(lot.anchor_hashes, lot.hashes, lot.before, lot.after, lot.owner[lot.first])
    assert set(lot.owner[lot.first][left | right]) == {20, 70}


@pytest.mark.parametrize("size", [50, 67, 84])
def test_every_byte_of_a_stretch_counts_in_its_hash(size):
    text = bytes(range(100, 100 + size))
    texts = [text, *(text[:at] + b"!" + text[at + 1:] for at in range(size))]
    begins = np.arange(size + 1) * size
    assert len(set(repeated_text.hash_stretches(b"".join(texts), begins, begins + size).tolist())) == size + 1
