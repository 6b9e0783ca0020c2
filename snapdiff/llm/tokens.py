"""Fast, exact use of public tokenizers inside Spark tasks.

Texts are cut where the tokenizer always cuts, so each part can be encoded on
its own and looked up the next time it occurs.  The tokenizer itself travels as
its file's text; executors need no copy of the file.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path
from typing import Any
from unicodedata import normalize

from snapdiff.llm.staging import CACHE_LIMIT, LONGEST_CACHED, process_cache


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to the one named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")


@lru_cache(maxsize=2)
def load_tokenizer(text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """How byte-level tokenizers spell bytes: printable ones as themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def spelled(text: str) -> str:
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(byte_letters())


class PartValues(dict):
    """What a tokenizer makes of parts of texts; parts not seen before are encoded when they are looked up.

    ``value`` turns the ids of a part into what is kept: their number, or the
    ids as bytes.  Most new parts are a word with or without a comma or full
    stop, which the tokenizer's model encodes directly.  Anything else goes
    through the whole tokenizer.  ``lower`` says that the tokenizer ignores case;
    ``known`` has values to start with.
    """

    def __init__(self, tokenizer, value: Callable[[list[int]], Any], lower: bool, known: dict[str, Any]):
        super().__init__(known)
        self.tokenizer, self.model, self.value, self.lower = tokenizer, tokenizer.model, value, lower
        self.marks = {mark: self.ids(mark) for mark in (".", ",")}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def __missing__(self, part: str) -> Any:
        word = part[1:] if part[:1] == " " else part
        end = self.marks.get(word[-1:], [])
        word = word[:-1] if end else word
        if self.lower and word.isalpha():
            word = word.lower() if word.isascii() else "".join(map(str.lower, normalize("NFC", word)))
        if word.isalpha():  # lower case can bring marks that are no letters
            word = word if len(word) == len(part) or part[0] != " " else " " + word
            ids = [token.id for token in self.model.tokenize(spelled(word))] + end
        else:
            ids = self.ids(part)
        value = self.value(ids)
        if len(part) <= LONGEST_CACHED:
            self[part] = value
        return value


class PartEncoder:
    """Encodes texts by their parts; ``cut`` must cut only where the tokenizer always does."""

    def __init__(
        self,
        tokenizer: str,
        cut: Callable[[str], list[str]],
        value: Callable[[list[int]], Any],
        lower: bool = False,
        known: dict[str, Any] | None = None,
    ):
        self.tokenizer = load_tokenizer(tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut, self.known = cut, known or {}
        self.values = process_cache(
            (hash(tokenizer), value.__qualname__), lambda: PartValues(self.tokenizer, value, lower, self.known)
        )

    def parts(self, text: str) -> Iterable[Any]:
        """The values of all parts of a text, in order.  A text with one of the special strings is one part."""
        if any(string in text for string in self.special):
            return [self.values.value(self.values.ids(text))]
        if len(self.values) > CACHE_LIMIT:
            self.values.clear()
            self.values.update(self.known)
        return map(self.values.__getitem__, self.cut(text))
