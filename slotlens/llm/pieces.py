"""Cut texts at spaces into pieces that a byte-level BPE tokenizer treats separately.

The split patterns of these tokenizers attach a single space to what follows
it.  A space before a character that is not white space is therefore always a
boundary: a text's tokens are the tokens of its pieces, one after another.
"""

from __future__ import annotations

import re

_BEFORE_TEXT = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")


def split_pieces(text: str) -> list[str]:
    """The pieces of a text in order, each but the first without its leading space."""
    if _OTHER_SPACE.search(text):
        return _BEFORE_TEXT.split(text)
    return text.split(" ")
