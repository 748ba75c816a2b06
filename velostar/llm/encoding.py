"""Token ids of whole texts from a word-wise BPE vocabulary file.

The vocabulary in question folds case, drops white space and merges only within
words, so a text's ids are those of its words in a row.  Words repeat far more
often than they are new: each one is encoded once per worker and its ids are
kept, which makes encoding several times faster than going text by text.  Texts that this may not be exact for (letters beyond
Latin, whose case and composition rules are longer; spelled-out special tokens)
go through the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"

#: Words kept per worker, the first ones seen, among which are the frequent ones, and the longest
#: word kept (about 50 MB; two or more workers share an executor's memory).
KEPT_WORDS, KEPT_LENGTH = 250_000, 40

LATIN_END = 0x250


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary's JSON text; by default the file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def latin(kind: str) -> str:
    """All characters below ``LATIN_END`` of a Unicode category, for a character class."""
    return "".join(chr(c) for c in range(LATIN_END) if unicodedata.category(chr(c)).startswith(kind))


def byte_letters() -> dict[int, int]:
    """Byte-level alphabet: printable bytes stand for themselves, others follow from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = sorted(set(range(256)) - set(printable))
    return {byte: 256 + n for n, byte in enumerate(hidden)}


class WordEncoder(dict):
    """Maps what stands between blanks to its token ids, each as four little-endian bytes."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        spec = json.loads(vocabulary)
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        letters, numbers = latin("L"), latin("N")
        for general, own in ((r"[\p{L}]", f"[{letters}]"), (r"[\p{N}]", f"[{numbers}]"),
                               (r"[^\s\p{L}\p{N}]", rf"[^\t-\r \x85\xa0{letters}{numbers}]")):
            split = split.replace(general, own)
        self.words = re.compile(split)
        # Python takes four control characters for blanks that the vocabulary does not.
        self.special = [t["content"] for t in spec["added_tokens"]] + ["\x1c", "\x1d", "\x1e", "\x1f"]
        self.beyond_latin = re.compile(f"[^\\x00-{chr(LATIN_END - 1)}]")

    def __missing__(self, chunk: str) -> bytes:
        words = self.words.findall(chunk)
        if len(words) > 1:
            ids = b"".join([self[word] for word in words])
        else:
            tokens = self.model.tokenize(chunk.encode().decode("latin-1").translate(self.letters))
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        if len(self) < KEPT_WORDS and len(chunk) <= KEPT_LENGTH:
            self[chunk] = ids
        return ids

    def _is_plain(self, text: str) -> bool:
        """Whether word-wise encoding is exact for the text."""
        if any(token in text for token in self.special):
            return False
        try:
            text.encode("latin-1")  # much faster than a search, and enough for most texts
        except UnicodeEncodeError:
            return not self.beyond_latin.search(text)
        return True

    def encode(self, text: str) -> bytes:
        """All ids of a text, without special tokens around it."""
        if self._is_plain(text):
            return b"".join(map(self.__getitem__, text.lower().split()))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class Vocabulary:
    """A vocabulary's JSON text, with an encoder that is made where it is first used.

    As a broadcast value it keeps the encoder for all tasks of a job on one worker,
    and lets go of its memory when the worker moves on to other jobs.
    """

    def __init__(self, text: str):
        self.text = text

    def __getstate__(self) -> dict:
        return {"text": self.text}

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.text)
