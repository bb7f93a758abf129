"""Encode whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np

SPECIAL_TOKEN = "<|endoftext|>"
#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class TextEncoder:
    """Texts to arrays of token ids.

    ``folder`` holds the vocabulary twice: ``<name>.json`` for the tokenizers
    library, whose results count, and the same ranks in ``<name>.tiktoken``,
    which are three times as fast to encode with.  Only texts that spell out
    the special token need the former.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        import tiktoken
        from tokenizers import Tokenizer
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})
        self._tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))

    def encode(self, text: str) -> np.ndarray:
        if SPECIAL_TOKEN in text:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._ranks.encode_ordinary(text)
        return np.array(ids, "<u4")
