"""Quality rules as a short-circuit cascade.

A document is kept when no rule rejects it, so the order of the rules changes
only the cost. Each rule's cost and share of rejected rows are measured on a
sample, and the rules run in order of rejections per second: Spark evaluates
``CASE WHEN`` branches in turn and stops at the first that holds.

All measures are SQL expressions over one row. Null texts and texts without
words have no words; they are rejected for being short. Repeated rows and ids
are judged row by row.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
BLANKS = r"[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Rejects a row when the SQL condition ``rejects`` holds; null counts as not holding."""

    name: str
    rejects: str


#: Conditions over the columns that ``measure_text`` adds.
BASE_RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
)
RULES = (
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("symbols", "4 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
)


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, computed once per row however often it is used."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def measure_text(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Lines without a word count neither as lines nor as repeats. A word is
    repeated when it lies in a run of three words that the text holds twice or
    more. Such runs are found by sorting the hashes of all runs together with
    their positions, so the cost grows with the text's length and not with its
    square.
    """
    text = f"coalesce({text_column}, '')"
    runs = "if(size(w) < 3, array(), transform(slice(w, 1, size(w) - 2), (x, i) -> xxhash64(x, w[i + 1], w[i + 2])))"
    # Most texts have no repeated run and skip the sort.
    placed = "if(size(array_distinct(r)) = size(r), array(), array_sort(transform(r, (h, i) -> struct(h AS h, i AS i))))"
    repeated = """sort_array(transform(filter(p, (x, k) -> if(k > 0, x.h = p[k - 1].h, false)
                                                  OR if(k + 1 < size(p), x.h = p[k + 1].h, false)), x -> x.i))"""
    # Each repeated run adds the words up to the next one, three at most.
    covered = """aggregate(transform(a, (x, k) -> if(k + 1 < size(a), least(3, a[k + 1] - x), 3)),
                           0L, (total, n) -> total + n)"""
    words = let("w", f"filter(split({text}, '{BLANKS}'), x -> x != '')", "struct(cast(size(w) AS long) AS n_words, "
                + let("r", runs, let("p", placed, let("a", repeated, covered))) + " AS n_repeat_words)")
    lines = let("l", f"filter(split({text}, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')",
                "struct(cast(size(l) AS long) AS n_lines, cast(size(l) - size(array_distinct(l)) AS long) AS n_dup_lines)")
    measured = docs.withColumns({"_words": F.expr(words), "_lines": F.expr(lines)})
    return measured.withColumns({
        "n_words": F.col("_words.n_words"),
        "word_chars": F.expr(f"cast(length(regexp_replace({text}, '{BLANKS}', '')) AS long)"),
        "n_symbols": F.expr(f"cast(length({text}) - length(translate({text}, '{SYMBOLS}', '')) AS long)"),
        "n_lines": F.col("_lines.n_lines"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
    }).drop("_words", "_lines")


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 500) -> list[Rule]:
    """``rules`` by rejected rows per second of evaluation, measured on the first ``sample_rows`` rows of ``docs``.

    The sample decides the order only; the rules themselves see every row. Only
    the verdicts are limited and collected, so Spark stops reading once it has
    enough of them, however many partitions there are.
    """
    measured = []
    for rule in rules:
        verdicts = measure_text(docs).select(F.expr(rule.rejects).alias("rejected")).limit(sample_rows)
        began = time.perf_counter()
        rejected = sum(bool(row.rejected) for row in verdicts.collect())
        measured.append((rejected / (time.perf_counter() - began), rule))
    return [rule for _, rule in sorted(measured, key=lambda x: (-x[0], x[1].name))]


def cascade(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    """Name of the first rule that rejects the row, or null."""
    first = " ".join(f"WHEN {rule.rejects} THEN '{rule.name}'" for rule in rules)
    return F.expr(f"CASE {first} END")


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES, text_column: str = "text",
                  sample_rows: int = 500) -> DataFrame:
    """``docs`` with its measures and ``rejected_by``, the rule that stopped the cascade; null keeps the row.

    Which of several failing rules is named depends on the measured order;
    whether a row is rejected does not.
    """
    ordered = order_rules(docs.select(F.col(text_column).alias("text")), rules, sample_rows)
    return measure_text(docs, text_column).withColumn("rejected_by", cascade(ordered))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(" OR ".join(f"({rule.rejects})" for rule in BASE_RULES)).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"))
