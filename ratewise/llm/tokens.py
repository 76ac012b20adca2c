"""Token ids of texts, encoded word by word in whole columns.

The tokenizers this supports never join text across blanks, so a text's ids are its
words' ids end to end.  The distinct words of a column are encoded once, and Arrow puts
the ids in the places of the words.  Most words are letters with marks after them; those
are pieces of their own, which byte-pair merging by ranks encodes in one call for the
whole column.  All other words go through the full tokenizer and are remembered.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .token_alignment import byte_values

VOCABULARY = "word_bpe_49k.json"

# Texts are encoded in columns of this many rows, which bounds a task's memory.
ROWS_AT_ONCE = 2000

REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 48

# str.split() and Arrow also cut at these, which tokenizers treat as symbols.
SEPARATORS = "[\x1c-\x1f]"

# Letters of Western Europe, whose lower case and Unicode form are beyond doubt, then marks.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r'.,;:!?*#$%&|()"\-'
PLAIN = f"^[{LETTERS}]+[{MARKS}]*$"

WORD_END = "</w>"


class Encoder:
    """Gives the ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side already
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._remembered: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        known = byte_values()
        # a line end closes each piece in place of the vocabulary's own sign; identifiers rise in the order of merges
        ranks = {bytes(known[c] for c in t.removesuffix(WORD_END)) + b"\n" * t.endswith(WORD_END): i
                 for t, i in content["model"]["vocab"].items() if t not in special}
        self._pieces = Encoding("pieces", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._closes = np.zeros(max(ranks.values()) + 1, bool)
        self._closes[[i for t, i in ranks.items() if t.endswith(b"\n")]] = True

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Ids of words that match ``PLAIN``."""
        if not len(words):
            return pa.array([], pa.large_binary())
        pieces = pc.replace_substring_regex(pc.utf8_lower(words), f"([^{MARKS}])([{MARKS}])", "\\1\n\\2")
        ids = self._pieces.encode_to_numpy("\n".join(pieces.to_numpy(zero_copy_only=False)) + "\n").astype("<u4")
        count = 1 + np.asarray(pc.greater(pc.binary_length(pieces), pc.binary_length(words)).cast(pa.int8())).astype(int)
        ends = np.flatnonzero(self._closes[ids])[np.cumsum(count) - 1] + 1
        return binary(np.concatenate([[0], ends]) * 4, pa.py_buffer(ids))

    def _encode_others(self, words: pa.Array) -> pa.Array:
        """Ids of any words."""
        words = words.to_pylist()
        new = list(set(words) - self._remembered.keys())
        found = dict(zip(new, (np.array(e.ids, "<u4").tobytes() for e in
                               self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        out = pa.array([found[w] if w in found else self._remembered[w] for w in words], pa.large_binary())
        if len(self._remembered) + len(found) > REMEMBERED_WORDS:
            self._remembered.clear()
        self._remembered.update((w, ids) for w, ids in found.items() if len(w) <= REMEMBERED_LENGTH)
        return out

    def encode_column(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """The ids of every text, followed by ``end_id`` if there is one; a null text has no other ids."""
        texts = texts.fill_null("")
        whole = np.asarray(pc.match_substring_regex(texts, SEPARATORS).cast(pa.int8())).astype(bool)
        split = pc.utf8_split_whitespace(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        coded = split.flatten().dictionary_encode()
        plain = pc.match_substring_regex(coded.dictionary, PLAIN)
        mask = np.asarray(plain.cast(pa.int8())).astype(bool)
        ids = pa.concat_arrays([self._encode_plain(coded.dictionary.filter(plain)),
                                self._encode_others(coded.dictionary.filter(pc.invert(plain)))])
        place = np.where(mask, np.cumsum(mask) - 1, mask.sum() + np.cumsum(~mask) - 1)
        laid = ids.take(pa.array(place[np.asarray(coded.indices)]))
        starts = np.asarray(split.offsets) - split.offsets[0].as_py()
        out = binary(np.frombuffer(laid.buffers()[1], np.int64)[starts], laid.buffers()[2])
        if whole.any():
            out = pc.replace_with_mask(out, pa.array(whole), self._encode_others(texts.filter(pa.array(whole))))
        if end_id is None:
            return out
        end, nothing = (pa.scalar(x, pa.large_binary()) for x in (end_id.to_bytes(4, "little"), b""))
        return pc.binary_join_element_wise(out, end, nothing)

    def encode(self, text: str | None) -> bytes:
        return self.encode_column(pa.array([text], pa.string()))[0].as_py()


def binary(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    """An array of the bytes between each two offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), data])


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Encoder:
    """The process's encoder for a vocabulary file; by default the one in TOKENIZER_DIR."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
