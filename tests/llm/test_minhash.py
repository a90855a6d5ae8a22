"""Near duplicates against a comparison of all pairs. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hirescope.llm import minhash as M

ODD_TEXTS = [None, "", " \n\t", "a", "A\r", "a b c", "c b a", "é É", "É é", "one two three four", "four three two one", "x\xa0y z", "long " * 9000]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows) -> list[tuple]:
    """(id, size of the set, smallest id of the component) of each row."""
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label[find(i)] = find(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, a cloud of edited copies around one text, chains of edits, and copies at the limit of similarity."""
    rng = random.Random(1)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    def edited(text, edits):
        text = list(text)
        for at in rng.sample(range(len(text)), edits):
            text[at] = f"e{rng.randrange(9999)}"
        return text

    texts = [words(rng.randrange(1, 300)) for _ in range(60)]
    centre, chain = words(150), words(120)
    texts += [edited(centre, rng.randrange(1, 9)) for _ in range(120)]
    for _ in range(12):
        chain = edited(chain, 2)
        texts.append(chain)
    for n in range(20, 60):
        base = words(n)
        texts += [base, base + words(n // 4 - 1), base[:-1] + words(1)]
    texts = [" ".join(t) for t in texts] + ODD_TEXTS
    texts += rng.sample(texts, 60)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("sets, in_family, lot", [(1024, 1 << 19, 1 << 16), (16, 3000, 500)])
def test_components_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, sets, in_family, lot):
    """In whole groups, and dealt in small chunks and lots."""
    for name, value in (("CHUNK_SETS", sets), ("CHUNK_SHINGLES", in_family), ("LOT_SETS", lot), ("LOT_SHINGLES", 20 * lot)):
        monkeypatch.setattr(M, name, value)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, size int")
    assert sorted(map(tuple, M.link_near_copies(docs).collect())) == expected(rows)


def test_stored_documents(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, M.keep_first_copies(spark, str(tmp_path)).collect()))
    assert got == [(*row, row[0] == row[2]) for row in expected(rows)]


def test_repeated_and_null_ids(spark):
    first, second = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    table = [(1, first), (1, second), (1, first), (2, second + " c"), (None, first + " c"), (None, None), (None, "alone here")]
    got = M.link_near_copies(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, 47, 1), (1, 47, 1), (1, 47, 1), (2, 48, 1), (None, 48, 1), (None, 0, None), (None, 1, None)]))


@pytest.mark.parametrize("size", [1, 3, 40, 1000])
def test_sketches_fill_and_agree_as_often_as_sets_are_similar(size):
    rng = np.random.default_rng(size)
    agreeing = []
    for _ in range(60):
        union = rng.integers(0, 2 ** 64, 5 * size, np.uint64)
        a, b = M.sketch(np.unique(union[:4 * size])), M.sketch(np.unique(union))
        assert a.max() < M.EMPTY > b.max()
        agreeing.append(np.mean(a == b))
    assert abs(np.mean(agreeing) - 0.8) < 0.02 and min(agreeing) > 0.55


def test_empty_table(spark):
    assert M.link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
