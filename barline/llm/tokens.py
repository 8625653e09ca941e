"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The tokenizer file that ``TOKENIZER_DIR`` holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level BPE files write for each byte, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the ids of a byte-level BPE file, special tokens included.

    The vocabulary is read from the ``tokenizers`` file and run by ``tiktoken``,
    which gives the same ids several times faster.  A text that its pattern
    matcher refuses (very long runs of white space) goes to ``tokenizers``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items()
                 if word not in self.special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        self.exact = Tokenizer.from_file(path)
        self.size = max([*ranks.values(), *self.special.values()]) + 1
        #: Bytes of text that each id stands for.
        self.width = np.zeros(self.size, np.int64)
        for word, i in [*ranks.items(), *((k.encode(), v) for k, v in self.special.items())]:
            self.width[i] = len(word)

    def ids(self, text: str | None) -> np.ndarray:
        """The text's ids; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        try:
            return np.asarray(self.fast.encode_to_numpy(text, allowed_special="all"), np.uint32)
        except BaseException as error:  # the matcher's panics are not Exceptions
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)
