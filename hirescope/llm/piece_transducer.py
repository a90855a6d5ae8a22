"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model compiles to three transducers: the normaliser (a dummy prefix, and
white space written as U+2581), the pieces (one arc per piece, from its
characters to its id), and the byte fallback (an arc per character outside the
alphabet, to the ids of its bytes). Composed with an input, they give a
lattice of positions whose arcs are pieces, and the encoding is the shortest
path in the tropical semiring: costs add along a path and the smallest wins.

Pieces of a byte-pair model carry merge ranks, not probabilities. There, two
pieces may follow each other only if merging would have left them apart, so an
arc that may not follow its predecessor weighs infinity, and the path of finite
weight is the byte-pair encoding. Whether two pieces may meet is found by
merging the characters of just these two, and remembered.

No piece holds U+2581 after another character, so no piece crosses the start
of a word, and few symbols ever follow a letter inside a piece. Cut there, the
parts of a text are independent, and each distinct part is solved once per
worker process.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
LETTERS = "A-Za-z\u00c0-\u024f"
# Characters of distinct words remembered by a worker process; beyond it the older half goes.
REMEMBERED_CHARACTERS = 2_000_000
REMEMBERED_PAIRS = 200_000
# Texts whose results leave a worker together; a whole batch of them would fill both its and Spark's memory.
TEXTS_AT_ONCE = 500


class PieceTransducer:
    """The compiled transducers of one byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.ids = {self.pieces[i]: i for i in range(size)
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        # What each id writes when read back; control ids write nothing.
        self.written = [b"" if library.is_control(i) else piece.encode() for i, piece in enumerate(self.pieces)]
        for byte, i in self.byte_ids.items():
            self.written[i] = bytes([byte])
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        # The pieces as a trie: each prefix of a piece, and whether it is one itself.
        self.prefixes = {piece[:end]: False for piece in self.ids for end in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        joined = {pair[1] for piece in self.ids for pair in re.findall(f"(?=([{LETTERS}][^{LETTERS}]))", piece)}
        ends = "".join(re.escape(c) for c in string.punctuation if c not in joined) or SPACE
        self.part = re.compile(f"{SPACE}*[{LETTERS}]++(?=[{ends}])|{SPACE}*[^{SPACE}]+|{SPACE}+")
        if len(self.byte_ids) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("The model needs byte fallback and pieces that hold spaces only at their start")
        if library.encode("a  b", out_type=str) != self._checked("a  b"):
            raise ValueError("The model's normaliser changes text in ways this transducer does not cover")

    def _checked(self, text: str) -> list[str]:
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.remembered = 0
        return [self.pieces[i] for i in self.encode(text)]

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours by rank, the leftmost first among equals, until none fits."""
        cost_of, none = self.costs.get, float("inf")
        costs = [cost_of(a + b, none) for a, b in pairwise(symbols)]
        while costs and (least := min(costs)) < none:
            at = costs.index(least)
            joined = symbols[at] + symbols[at + 1]
            symbols[at:at + 2] = [joined]
            del costs[at]
            if at:
                costs[at - 1] = cost_of(symbols[at - 1] + joined, none)
            if at < len(costs):
                costs[at] = cost_of(joined + symbols[at + 1], none)
        return symbols

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart: the arc between them has finite weight.

        Before the first piece of a word stands the empty one.
        """
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            known = self.apart[left, right] = self._merge([*left, *right]) == [x for x in (left, right) if x]
        return known

    def arcs(self, word: str, start: int) -> list[str]:
        """The arcs that leave a position, the longest last: all pieces there, and one character at least."""
        arcs, known = [word[start]], self.prefixes.get
        if arcs[0] in self.prefixes:
            for end in range(start + 2, len(word) + 1):
                piece = word[start:end]
                whole = known(piece)
                if whole:
                    arcs.append(piece)
                elif whole is None:
                    break
        return arcs

    def shortest_path(self, word: str) -> list[int]:
        """Ids on the path of finite weight through the word's lattice.

        Every prefix of a word has exactly one such path, so a position from
        which the search had to turn back is never entered again.
        """
        at, size, last, path, dead, apart = 0, len(word), "", [], set(), self.apart.get
        waiting = [self.arcs(word, 0)]
        while at < size:
            if waiting[-1]:
                piece = waiting[-1].pop()
                free = apart((last, piece))
                if (self.may_follow(last, piece) if free is None else free) and at + len(piece) not in dead:
                    path.append(piece)
                    last = piece
                    at += len(piece)
                    if at < size:
                        waiting.append(self.arcs(word, at))
            else:
                dead.add(at)
                waiting.pop()
                at -= len(path.pop())
                last = path[-1] if path else ""
        out: list[int] = []
        for piece in path:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; null and empty texts have none."""
        found = self.part.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if self.remembered > REMEMBERED_CHARACTERS:
            for word in list(islice(self.words, len(self.words) // 2)):
                del self.words[word]
                self.remembered -= len(word)
        for word in list(filterfalse(self.words.__contains__, set(found))):
            self.words[word] = np.array(self.shortest_path(word), np.int32).tobytes()
            self.remembered += len(word)
        return np.frombuffer(b"".join(map(self.words.__getitem__, found)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids: the same transducers read from output to input."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def load_transducer(model: bytes) -> PieceTransducer:
    """The model's transducer, compiled once per Python worker."""
    return PieceTransducer(model)


def portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of ``batches`` in arrays of ``TEXTS_AT_ONCE`` at most."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text", output: str = "pieces") -> DataFrame:
    """``docs`` with an array column of piece ids."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = load_transducer(model.value)
        for texts in portions(batches):
            yield id_lists([transducer.encode(text.as_py()) for text in texts])

    return docs.withColumn(output, F.arrow_udf(encode, "array<int>")(text_column))


def decode_pieces(docs: DataFrame, model_path: str, ids_column: str = "pieces", output: str = "decoded") -> DataFrame:
    """``docs`` with the text of a column of piece ids; null ids give empty text."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = load_transducer(model.value)
        for ids in portions(batches):
            yield pa.array([transducer.decode(x.as_py() or []) for x in ids], pa.string())

    return docs.withColumn(output, F.arrow_udf(decode, "string")(ids_column))


def piece_model(model_path: str | None = None) -> str:
    return model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def checked_pieces(transducer: PieceTransducer, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Structs of a text's piece ids and whether decoding them gives the text back."""
    for texts in portions(batches):
        ids, same = [], []
        for text in texts:
            ids.append(transducer.encode(text.as_py()))
            same.append(transducer.decode(ids[-1].tolist()) == (text.as_py() or ""))
        yield pa.StructArray.from_arrays([id_lists(ids), pa.array(same, pa.bool_())], ["pieces", "round_trip"])


def encode_with_check(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, pieces, round_trip): piece ids, and whether decoding them gives the text back."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from checked_pieces(load_transducer(model.value), batches)

    checked = F.arrow_udf(check, "struct<pieces:array<int>,round_trip:boolean>")
    return docs.select("doc_id", checked("text").alias("c")) \
        .select("doc_id", F.size("c.pieces").cast("long").alias("n_pieces"), "c.pieces", "c.round_trip")


def encode_document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document under the 32k vocabulary, each checked by decoding."""
    return encode_with_check(spark.read.parquet(f"{data_dir}/documents.parquet"), piece_model(model_path))
