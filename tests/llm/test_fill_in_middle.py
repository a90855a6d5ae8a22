"""Fill-in-middle documents against a plain loop. All texts here are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from hirescope.llm import fill_in_middle as M

ODD_TEXTS = [None, "", "a", " \n", "é漢😀é", "holds <M> itself", "ends with <", "<P", "S>x<", "line\r\nline\n", "long " * 5000]


def expected(doc_id, text: str) -> tuple:
    """Form, cuts and output of a text whose units are characters."""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("limit", [M.UNITS_PER_MATCH, 7])
def test_outputs_equal_a_plain_loop_and_restore(spark, monkeypatch, limit):
    monkeypatch.setattr(M, "UNITS_PER_MATCH", limit)
    units = M.unit_pattern(".")
    rows = [(None if i % 11 == 5 else i // 2, text, "mine") for i, text in enumerate(ODD_TEXTS * 12)]
    for doc_id, text, _ in rows:
        assert M.rearrange(text, None if doc_id is None else str(doc_id), units) == expected(doc_id, text or "")
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")  # a clashing column name
    got = M.fill_in_middle(docs).selectExpr("doc_id", "text", "fim.*", f"{M.restored_text('fim.output', 'fim.form')} AS restored")
    found = got.collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:7] == expected(r.doc_id, r.text or "") and r.restored == (r.text or "")


def test_cuts_fall_between_units():
    units = M.unit_pattern(r"\w+\s*")
    text = "three little words, and more "
    ends = {0, *M.unit_ends(text, units)}
    assert ends == {0, 6, 13, 18, 19, 20, 24, 29}
    for key in range(50):
        n, form, prefix, middle, _ = M.rearrange(text, str(key), units)
        assert n == 7 and (form == "plain" or {prefix, prefix + middle} <= ends)


def test_digests_of_stored_documents(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS * 4)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in M.rearrange_documents(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        *cuts, output = expected(doc_id, text or "")
        assert found[doc_id] == (*cuts, sha256(output.encode()).hexdigest(), sha256((text or "").encode()).hexdigest())


def test_empty_table(spark):
    assert M.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
