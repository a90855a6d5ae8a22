"""Tokenising through a memory of distinct words.

Texts repeat their words, so a worker encodes each distinct word once and
looks up the rest. A word here is a run of white space with the characters
after it; symbols that follow its letters are cut off. The tokenizers this
serves split text by a pattern under which no token crosses from another
character into white space, or from a letter or digit into a symbol other than
the apostrophe, so encoding word by word gives the same ids as encoding the
whole text, special tokens included.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np

# Unicode's white space, as the tokenizers' patterns understand it.
BLANKS = "\t-\r \x85\xa0  -     　"
WORD = rf"[^\W_]++(?=[!-&(-/:-@\[-`{{-~])|[^{BLANKS}]+"
# Characters of distinct words remembered by a worker process; beyond it the memory starts anew.
REMEMBERED_CHARACTERS = 10_000_000


class WordEncoder:
    """Encodes texts with a ``tokenizers`` definition, one library call per distinct word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        splitter = json.loads(definition).get("pre_tokenizer") or {}
        parts = splitter.get("pretokenizers", [splitter])
        if parts[-1].get("type") != "ByteLevel" or parts[-1].get("add_prefix_space"):
            raise ValueError("Only tokenizers with a byte-level splitter without prefix space encode word by word")
        self.tokenizer = Tokenizer.from_str(definition)
        first, *second = self.tokenizer.encode("a a", add_special_tokens=False).ids
        # Where white space leaves no trace in the ids, words are the same with and without it.
        lead = "" if second == [first] else f"[{BLANKS}]*"
        self.word = re.compile(f"{lead}(?:{WORD})" + (f"|[{BLANKS}]+" if lead else ""))
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text, without begin or end tokens; null is empty."""
        found = self.word.findall(text or "")
        new = list(filterfalse(self.words.__contains__, set(found)))
        if new:
            if self.remembered > REMEMBERED_CHARACTERS:
                self.words.clear()
                self.remembered, new = 0, list(set(found))
            self.remembered += sum(map(len, new))
            for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self.words[word] = np.array(encoding.ids, self.id_type).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, found)), self.id_type)


@lru_cache(maxsize=4)
def word_encoder(definition: str) -> WordEncoder:
    """The definition's encoder, kept with its memory for the life of the Python worker."""
    return WordEncoder(definition)
