"""Token ids of whole texts, with a public tokenizer's vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of this length is too long for the fast way, whose pattern engine runs out of stack near a million.
LONG_BLANK = re.compile(r"\s{100000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the rest follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def token_bytes(tokenizer_path: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary file; special tokens have none."""
    special = {t.content for t in Tokenizer.from_file(tokenizer_path).get_added_tokens_decoder().values()}
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = _byte_letters()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = b"" if token in special else bytes(letters[c] for c in token)
    return out


@cache
def encoder(tokenizer_path: str, special_as_text: bool = False) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids, as ``tokenizers`` gives them without added tokens.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library. Its vocabulary is merged
    by ``tiktoken``, which gives the same ids in a fraction of the time. Texts that spell out one
    of the vocabulary's special tokens, or have very long runs of white space, are encoded by ``tokenizers`` itself. With
    ``special_as_text`` such spellings are text like any other. A null text is empty."""
    whole = Tokenizer.from_file(tokenizer_path)
    whole.encode_special_tokens = special_as_text
    special = [] if special_as_text else [t.content for t in whole.get_added_tokens_decoder().values()]
    ranks = {token: i for i, token in enumerate(token_bytes(tokenizer_path)) if token}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, "<u4")
        if any(s in text for s in special) or len(text) >= 100_000 and LONG_BLANK.search(text):
            return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(fast.encode_ordinary(text), "<u4")

    return encode
