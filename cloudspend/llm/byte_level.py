"""Token ids of a byte-level BPE vocabulary, and borders at which long texts may be cut."""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np

from cloudspend.llm.token_counts import PRE_TOKEN

#: Text that is encoded at once. The tables made of it take many times as much.
SECTION = 1 << 20
#: A space between two letters or digits: neither byte-level nor SentencePiece tokens hold
#: one after another character, so a text can be cut before it.
BORDER = re.compile(r"(?<=\w) (?=\w)")


def sections(text: str, size: int = SECTION) -> Iterator[str]:
    """A text in parts of about ``size`` characters whose tokens are those of the whole text.
    Each part but the first begins with a space. A text without such borders stays whole."""
    begin = 0
    while begin + size < len(text) and (border := BORDER.search(text, begin + size)):
        yield text[begin:border.start()]
        begin = border.start()
    yield text[begin:]


def _bytes_by_letter() -> dict[str, int]:
    """How vocabulary files spell bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelCodec:
    """Ids as the ``tokenizers`` library gives them, found by the faster ``tiktoken``.

    With ``special`` the strings of special tokens in a text become those tokens, as is that
    library's default; without it they are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special: bool):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        cut, vocabulary = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
        if spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
            raise ValueError("only byte-level vocabularies that keep the text as it is are supported")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _bytes_by_letter()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in added}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [vocabulary[a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError("only vocabularies numbered in the order of their merges are supported")
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = not special
        self.fast = tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=added if special else {})
        self.allowed = "all" if special else set()
        #: The bytes that each id stands for.
        self.surface = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.surface[i] = token

    def encode(self, text: str) -> np.ndarray:
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Newer Unicode versions may class these as letters or digits.
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())


@functools.lru_cache(maxsize=2)
def byte_level_codec(tokenizer_json: str, special: bool) -> ByteLevelCodec:
    """A worker's codec, built once and kept between its tasks."""
    return ByteLevelCodec(tokenizer_json, special)
