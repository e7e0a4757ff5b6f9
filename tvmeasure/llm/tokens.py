"""Turning texts into token ids inside tasks."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tvmeasure.llm.words import WHITE_SPACE, counts_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The encoder starts afresh once the words that it remembers have this many tokens.
_MAX_CACHED_TOKENS = 2_000_000

# The first bytes in UTF-8 of the white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Byte-level splitting always parts ASCII white space from what precedes it if a visible character
# follows, and an ASCII letter from ASCII punctuation after it. A byte in _AHEAD and its successor
# in _BEHIND have a bit in common in just these cases: 1 for the first, 2 for the second.
_LOOKAHEAD_FLAGS = bytes(
    (byte in WHITE_SPACE) + 2 * bytes([byte]).isalpha() for byte in range(256)
)
_LOOKBEHIND_FLAGS = bytes(
    (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    + 2 * (0x20 < byte < 0x7F and not bytes([byte]).isalnum())
    for byte in range(256)
)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's definition; by default that of the byte-level one in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Gives the ids that a tokenizer gives without special tokens, encoding each word only once.

    That is possible for byte-level tokenizers, which never merge across words. Others are given
    whole texts. The name of a special token in a text is ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                added.special
                for added in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts, run together, and where each text's begin and the last's end."""
        if len(self._ids) > _MAX_CACHED_TOKENS:
            self._forget()
        data = b"".join(texts)
        text_starts = counts_to_offsets([len(text) for text in texts])
        cuts = self._cuts(data, text_starts)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        numbers = self._learn(words.dictionary.to_numpy(zero_copy_only=False))
        firsts = self._offsets[numbers]
        uses = words.indices.to_numpy()
        lengths = (self._offsets[numbers + 1] - firsts)[uses]
        bounds = counts_to_offsets(lengths)[np.searchsorted(cuts, text_starts)]
        return self._ids[concat_ranges(firsts[uses], lengths)], bounds

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def _cuts(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[text_starts] = True
        if self._by_word:
            ahead, behind = (
                np.frombuffer(data.translate(t), np.uint8)
                for t in (_LOOKAHEAD_FLAGS, _LOOKBEHIND_FLAGS)
            )
            case = (ahead[:-1] & behind[1:]) * ~cut[1:-1]
            cut[:-2] |= case == 1
            cut[1:-1] |= case == 2
        return np.flatnonzero(cut)

    def _learn(self, words: np.ndarray) -> np.ndarray:
        """The numbers of some distinct words, after encoding those that are new."""
        numbers = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        new = np.flatnonzero(numbers < 0)
        texts = (word.decode(errors="replace") for word in words[new])
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        numbers[new] = len(self._numbers) + np.arange(len(new))
        self._numbers.update(zip(words[new], numbers[new].tolist()))
        ends = len(self._ids) + counts_to_offsets(list(map(len, ids)))[1:]
        self._offsets = np.concatenate([self._offsets, ends])
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(ids), "<u4")]
        )
        return numbers
