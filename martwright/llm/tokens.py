"""Token ids of whole texts with a public tokenizer, encoded once per distinct word."""

from __future__ import annotations

import os
import re
from array import array

#: A word of Latin letters and the marks after it never share a token in a word-level vocabulary.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
WORD_AND_MARKS = re.compile(f"([{LETTERS}]*)([,.;:!?*&#%$]*)")


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Maps a chunk of text without white space to its ids as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space and normalise letter by letter, the ids of
    a text are those of its chunks in order.  The memory of chunks is emptied when
    it holds ``limit``.  With ``special_as_text`` the names of special tokens in a
    text are plain text.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False, limit: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.whole.encode_special_tokens = special_as_text
        self.model, self.limit = self.whole.model, limit
        normal, pieces = self.whole.normalizer.normalize_str, self.whole.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): pieces(normal(c))[0][0] for c in LETTERS}

    def __missing__(self, chunk: str) -> bytes:
        """Words of Latin letters go straight to the merges; anything else takes the whole tokenizer."""
        word, marks = WORD_AND_MARKS.match(chunk).groups()
        if len(word) + len(marks) < len(chunk):
            ids = array("I", self.whole.encode(chunk, add_special_tokens=False).ids).tobytes()
        elif word and marks:
            ids = self[word] + self[marks]
        else:
            spelled = word.translate(self.spelling) or marks
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes() if spelled else b""
        self[chunk] = ids
        return ids

    def encode_all(self, texts) -> list[bytes]:
        """The ids of each text."""
        out = []
        for text in texts:
            if len(self) > self.limit:
                self.clear()
            chunks = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            out.append(b"".join(map(self.__getitem__, chunks)))
        return out
