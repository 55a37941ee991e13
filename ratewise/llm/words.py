"""Words of a text in any script."""

from __future__ import annotations

import re
from collections.abc import Iterator

from ratewise.llm.batches import CHARACTERS

# Scripts written without spaces (Thai to Tibetan, Burmese, Khmer, kana, Han): each character is a word.
_UNSPACED = r"฀-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+|[^\w\s]")
_BREAK = re.compile(r"\W")


def words(text: str) -> Iterator[list[str]]:
    """The words and punctuation marks of a text in lower case, a part of the text at a time.
    Parts end between words, so how a text is cut changes nothing."""
    at = 0
    while at < len(text):
        end = at + CHARACTERS
        found = _BREAK.search(text, end) if end < len(text) else None
        end = found.end() if found else len(text)
        yield _WORD.findall(text[at:end].lower())
        at = end
