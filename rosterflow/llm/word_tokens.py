"""Token ids of whole texts by the ``tokenizers`` library, with each frequent word encoded once.

Texts are cut only where the tokenizer itself always cuts, so joining the ids of the parts gives the
ids of the text. Parts are looked up in a dictionary of bounded size, and only new ones go to the
library.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from types import ModuleType

MAX_WORDS = 500_000
#: How byte-level vocabularies write a space.
BYTE_SPACE = "Ġ"
#: White space as the tokenizers see it: Python's class without four control characters.
SPACE = r"[^\S\x1c-\x1f]"
OTHER_SPACE = re.compile(r"[^\S \n]|\0")
SPACED_WORDS = re.compile(rf" ?(?:(?!{SPACE}).)+|{SPACE}+(?!(?!{SPACE}).)|{SPACE}+", re.S)


def spaceless_words(text: str) -> list[str]:
    """Parts for a tokenizer that drops white space."""
    return text.replace("\n", " ").split(" ")


def spaced_words(text: str) -> list[str]:
    """Parts for a byte-level tokenizer, where a word takes the space before it along."""
    if OTHER_SPACE.search(text) or any(x in text for x in ("  ", " \n", "\n ", "\n\n")):
        return SPACED_WORDS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class WordTokens(dict):
    """``encode`` gives a text's ids as little-endian unsigned 32-bit integers in bytes.

    The dictionary itself holds the ids of parts met lately; a part that is missing is encoded then.
    """

    def __init__(self, path: str, parts: Callable[[str], list[str]], lower: bool = False, max_words: int = MAX_WORDS):
        """``lower``: the tokenizer lower-cases, so ASCII words need no entry for each way to write them."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.library, self.parts, self.lower, self.max_words = Tokenizer.from_file(path), parts, lower, max_words
        self.model = self.library.model
        self.older: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.max_words:  # parts not met again until the next time are forgotten
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.parts(text or "")))

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            if part[-1:] in (",", ".") and part[:-1].lstrip(" ").isalpha():  # a token of its own after letters
                ids = self[part[:-1]] + self[part[-1]]
            elif part.isascii() and part.lstrip(" ").isalpha():  # one word to any tokenizer here: its model will do
                word = part.lower() if self.lower else part
                ids = self[word] if word != part else array(
                    "I", [t.id for t in self.model.tokenize(part.replace(" ", BYTE_SPACE))]).tobytes()
            else:
                ids = array("I", self.library.encode(part, add_special_tokens=False).ids).tobytes()
        self[part] = ids
        return ids


def worker_tokens(path: str, parts: Callable[[str], list[str]], lower: bool = False) -> WordTokens:
    """The tokens known to this Python worker, which runs many tasks one after the other."""
    kept = sys.modules.setdefault("rosterflow_worker_tokens", ModuleType("rosterflow_worker_tokens")).__dict__
    if (path, lower) not in kept:
        kept[path, lower] = WordTokens(path, parts, lower)
    return kept[path, lower]
