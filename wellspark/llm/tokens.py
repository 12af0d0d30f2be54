"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

# How this vocabulary cuts text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"  # one id, the first after the vocabulary's own


def default_vocabulary() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _ranks(vocabulary: str) -> dict[bytes, int]:
    with open(vocabulary, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(vocabulary: str):
    """Text -> array of ids; ``END_OF_TEXT`` inside a text is its one id."""
    import tiktoken

    ranks = _ranks(vocabulary)
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of a million blanks or more exceeds the stack of its pattern matcher
            return np.array(_slow_encoder(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@lru_cache(maxsize=2)
def plain_encoder(vocabulary: str):
    """Text -> list of ids; ``END_OF_TEXT`` inside a text is text like any other."""
    import tiktoken

    encoding = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(vocabulary), special_tokens={})

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode_ordinary(text)
        except ValueError:  # as above
            slow = _slow_encoder(vocabulary, special=False)
            return slow.encode(text, add_special_tokens=False).ids

    return encode


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for, in order of the ids."""
    ranks = _ranks(vocabulary)
    return sorted(ranks, key=ranks.get)


@lru_cache(maxsize=4)
def _slow_encoder(vocabulary: str, special: bool = True):
    """The same vocabulary, from the JSON file beside the rank file, for texts of any form."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
    tokenizer.encode_special_tokens = not special
    return tokenizer


@lru_cache(maxsize=2)
def ends_sentence(vocabulary: str) -> np.ndarray:
    """For each id, whether a sentence or line can end with it."""
    ranks = _ranks(vocabulary)
    flags = np.zeros(max(ranks.values()) + 2, bool)
    flags[-1] = True  # END_OF_TEXT
    for token, rank in ranks.items():
        flags[rank] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
    return flags
