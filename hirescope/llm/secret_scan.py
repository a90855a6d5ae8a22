"""Secret scans that read assignments, not only patterns.

Three fixed patterns find credentials by their form. A lexer then reads the
text as source code or configuration, pairs each assigned name with its
literal, follows names that are assigned to other names, and scores every
literal by how sensitive the names are that it reaches. Literals that score
high enough are reported too, whatever their form.

Spans are code-point offsets, end exclusive. Null and empty texts have no
spans. Each row is judged on its own, so repeated rows and ids need no care.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# A name, an assignment sign of source code, JSON, YAML or INI files, and a quoted literal or a bare word.
BINDING = re.compile(
    r"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*)["']?[ \t]*(?::=|=>|[:=])[ \t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'#;,(){}\[\]]+))""", re.ASCII)
NAME = re.compile(r"[A-Za-z_$][\w.$-]*", re.ASCII)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

# How strongly a part of a name says that its value is secret.
SENSITIVE_PARTS = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "credential": 3,
                   "credentials": 3, "apikey": 3, "private": 2, "auth": 2, "key": 1, "api": 1, "access": 1,
                   "signing": 1, "encryption": 1}
PLACEHOLDER = re.compile(r"^(?:<.*>|\$\{.*\}|%.*%|\{\{.*\}\}|x+|\*+|changeme|example|none|null|true|false|todo)$", re.IGNORECASE)
LITERAL_SCORE = 3.5
MIN_LITERAL = 8


def name_weight(name: str) -> int:
    """Sum of the weights of the sensitive words that a camelCase or snake_case name is made of."""
    return sum(SENSITIVE_PARTS.get(part.lower(), 0) for part in NAME_PARTS.findall(name))


def literal_score(literal: str, weight: int) -> float:
    """Sensitivity of the names plus up to two points for how random the literal looks."""
    if weight == 0 or len(literal) < MIN_LITERAL or PLACEHOLDER.match(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return weight + min(2.0, entropy / 2)


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals assigned to sensitive names, directly or through other names."""
    bound: dict[str, tuple[int, int]] = {}
    weights: dict[tuple[int, int], int] = {}
    for match in BINDING.finditer(text):
        name, group = match[1], match.lastindex
        span = match.span(group)
        if group == 4 and NAME.fullmatch(match[4]) and match[4] in bound:
            span = bound[match[4]]  # a name: its literal now has this name too
        bound[name] = span
        weights[span] = max(weights.get(span, 0), name_weight(name))
    return [span for span, weight in weights.items() if literal_score(text[slice(*span)], weight) >= LITERAL_SCORE]


def secret_spans(text: str | None) -> list[dict]:
    """All spans of a text, ordered by start and then kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    if "=" in text or ":" in text:
        found += [(start, 3, end) for start, end in sensitive_literals(text)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([secret_spans(text.as_py()) for text in texts], SPANS)


def find_secrets(docs: DataFrame, text_column: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with an array column of secret spans: kind, start, end."""
    return docs.withColumn(output, F.arrow_udf(_scan, "array<struct<kind:string,start:int,end:int>>")(text_column))


def scan_digest(found: DataFrame) -> DataFrame:
    """Per document the number of secrets of each fixed kind, the SHA-256 of their list, and the list of all spans.

    A list holds kind:start:end entries, joined by commas.
    """
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id",
        *(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) AS n_{kind}" for kind in KINDS[:3]),
        f"sha2({listed.format("filter(secrets, s -> s.kind != 'literal')")}, 256) AS base_sha256",
        f"{listed.format('secrets')} AS spans")


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digests and spans of the secrets in every document."""
    return scan_digest(find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")))
