"""Boilerplate against a plain loop, and what must survive it. All pages here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
from hirescope.llm import line_dedup


def expected(pages, max_ratio: float, min_pages: int) -> Counter:
    """(site, text, lines dropped) of each (site, text)."""
    distinct = {(site, frozenset(filter(None, (line.strip(" \t\r") for line in (text or "").split("\n"))))) for site, text in pages}
    totals, holding = Counter(site for site, _ in distinct), defaultdict(Counter)
    for site, lines in distinct:
        holding[site].update(lines)
    found = Counter()
    for site, text in pages:
        lines = text and text.split("\n")
        kept = text and [line for line in lines if holding[site][line.strip(" \t\r")] < max(min_pages, 1)
                         or holding[site][line.strip(" \t\r")] <= max_ratio * totals[site]]
        found[site, text and "\n".join(kept), len(lines) - len(kept) if text else 0] += 1
    return found


def test_dropped_lines_equal_a_plain_loop(spark):
    rng = random.Random(1)
    pages = [(rng.choice(["a", "a", "b", None]), "\n".join(rng.choice(["menu", " menu\t", "", "x", "y", f"text {rng.randrange(90)}", f"line {i}"])
                                                           for _ in range(rng.randrange(6)))) for i in range(400)] + [("a", None), ("c", "menu")]
    got = line_dedup.drop_common_lines(spark.createDataFrame(pages, "site string, text string"), "site", max_ratio=0.1)
    assert Counter(map(tuple, got.collect())) == expected(pages, 0.1, line_dedup.MIN_PAGES)


def test_pages_with_markup_and_invalid_addresses(spark, tmp_path):
    html = "<html><head><style>p {{}}</style></head><body><nav>menu</nav><!-- note --><p>text {}</p></body></html>"
    pages = [(i, f"https://A.example/{i}", html.format(i)) for i in range(4)] + [(9, "https://not a host/", html.format(9)), (10, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r.page_id: (r.host, r.text and re.sub(r"\n+", "|", r.text).strip("|"), r.lines_dropped)
            for r in line_dedup.drop_page_boilerplate(spark, str(tmp_path)).collect()}
    assert rows == {**{i: ("a.example", f"text {i}", 1) for i in range(4)}, 9: (None, "menu|text 9", 0), 10: (None, None, 0)}


def test_edited_copies_keep_their_text(spark, tmp_path):
    """Forty texts with a menu, and one text in three copies that differ in the last line."""
    rng = random.Random(2)

    def lines(n):
        return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(8)) for _ in range(n)]

    copied = lines(10)
    texts = ["\n".join(["menu", *lines(10)]) for _ in range(40)] + ["\n".join([*copied, f"updated {i}"]) for i in range(3)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_boilerplate(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in cut.collect()} == {i: t.removeprefix("menu\n") for i, t in enumerate(texts)}
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_near_duplicates(spark, cut, str(tmp_path)).collect()}
    assert set(range(40)) <= set(kept) and any(kept.get(i) == texts[i] for i in (40, 41, 42))
