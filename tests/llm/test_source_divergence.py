"""The source audit against plain loops with exact integers. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirescope.llm import source_divergence as M


def expected(rows, min_texts: int, top_terms: int) -> Counter:
    """(lang, source, part, item, value, rank) for rows of (text, lang, source)."""
    uses, texts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        text, lang, source = (value or "" for value in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        uses[lang, source].update(terms)
        texts[lang].update(set(terms))
    found = Counter()
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= min_texts]
        groups = {source: counts for (of, source), counts in uses.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(items):
            return enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1)

        usual = shares(sum(groups.values(), Counter()))
        own = {source: shares(counts) for source, counts in groups.items()}
        for source, p in own.items():
            def differ(q, terms, p=p):
                return sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms)

            for rank, (item, value) in ranked([(o, differ(q, kept)) for o, q in own.items() if o != source]):
                found[lang, source, "pair", item, value, rank] += 1
            more = [(t, differ(usual, [t])) for t in kept if groups[source][t] and p[t] > usual[t]]
            for rank, (item, value) in ranked(more):
                if rank <= top_terms:
                    found[lang, source, "term", item, value, rank] += 1
    return found


@pytest.fixture
def rows():
    rng = random.Random(1)
    made = [(" ".join(f"{rng.choice('ABcdé漢')}{'xyz'[:rng.randrange(4)]}{rng.choice('pqrstuv')}" for _ in range(rng.randrange(40))),
             rng.choice(["en", "en", "de"]), f"s{min(rng.randrange(12), rng.randrange(12))}") for _ in range(400)]
    odd = [(None, None, None), ("", "en", None), ("alone", "fr", "only"), ("a b", "it", "one"), ("123 ...", "it", "two"),
           ("naïve\xa0word x_y don't", "en", "s1"), ("word " * 3000, "en", "s2"), ("k " * 20, "en", "s3")]
    return made + odd * 2


@pytest.mark.parametrize("sources, terms, held", [(64, 512, 1 << 20), (3, 16, 5)])
def test_audit_equals_plain_loops(spark, rows, monkeypatch, sources, terms, held):
    """In one tile and in many small ones, with counts handed on at once and in lots."""
    for name, value in (("TILE_SOURCES", sources), ("TILE_TERMS", terms), ("HELD_TERMS", held)):
        monkeypatch.setattr(M, name, value)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert Counter(map(tuple, M.audit_sources(docs, min_texts=4, top_terms=3).collect())) == expected(rows, 4, 3)


def test_stored_documents(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("1L AS doc_id", "*", "'x' AS term", "1 AS n")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert Counter(map(tuple, M.audit_document_sources(spark, str(tmp_path)).collect())) == expected(rows, 10, 10)


def test_shares_stay_exact_beyond_64_bits(spark):
    got = spark.sql(f"SELECT {M.share('n', 'total', 'terms')} AS p FROM VALUES (70000000000L, 90000000001L, 5L), (0L, 0L, 0L) AS t(n, total, terms)")
    assert [r.p for r in got.collect()] == [1 + 10 ** 9 * 70000000002 // 90000000011, 1]


def test_descent_equals_the_full_matrix():
    rng = np.random.default_rng(2)
    unused = rng.integers(1, 50, 7)
    shares = np.where(rng.random((7, 21)) < 0.1, rng.integers(50, 10 ** 9, (7, 21)), unused[:, None])
    got = M.compare_sources(shares, unused, np.ones((7, 7), bool), 30)
    full = np.hstack([shares, np.repeat(unused[:, None], 9, axis=1)])
    assert np.array_equal(got, M.divergence(full[:, None], full[None]).sum(axis=2))


def test_empty_table(spark):
    assert M.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
