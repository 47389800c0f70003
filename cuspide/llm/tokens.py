"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: A text with a run of white space, or without any, of twice this length goes to the steadier encoder.
_LONG = 2500


class ByteTokens:
    """Encodes whole texts by the content of a ``tokenizers`` file with a byte-level BPE model.

    Special tokens' names in a text are ordinary text.  The faster of two equal
    encoders is used, but for very long runs, on which it would run out of stack.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        special = {t["id"] for t in model["added_tokens"]}
        byte_of = _byte_of_char()
        ranks = {bytes(map(byte_of.get, t)): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(tokenizer_json)
        self.steady.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        """The token ids as little-endian unsigned 32-bit numbers."""
        parts = (text[k : k + _LONG] for k in range(0, len(text) - _LONG + 1, _LONG))
        if any(len(part.split(None, 1)) < 2 for part in parts):
            return np.array(self.steady.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
