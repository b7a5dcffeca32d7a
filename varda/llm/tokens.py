"""Encoding whole columns of text with a word-level BPE tokenizer file.

Such a tokenizer (white space dropped, pre-tokens never crossing a space) encodes a text
to the concatenation of its space-separated chunks.  So each distinct chunk of a batch is
encoded once, known words are remembered between batches, and the ids of the texts are
gathered with NumPy.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_FILE = "word_bpe_49k.json"
_MARKS = ".,;:!?"
_END_OF_WORD = "</w>"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class TextEncoder:
    """Token ids of Arrow string arrays; equal to the library's ids for each whole text."""

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        self.vocab_size = max(vocab.values()) + 1
        self._ends_word = np.zeros(self.vocab_size, bool)
        self._ends_word[[i for token, i in vocab.items() if token.endswith(_END_OF_WORD)]] = True
        self._known: dict[str, bytes] = {"": b""}
        self._remembered = remembered

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids[offsets[i]:offsets[i + 1]], the last of them ``end_id``; null is empty."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        chunks = pc.split_pattern(spaced, " ")
        bounds = chunks.offsets.to_numpy().astype(np.int64)
        words = chunks.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        parts, core, tail = self._split(words.dictionary)
        coded = self._encode_parts(parts)
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        pool = np.frombuffer(b"".join(coded), "<u4")
        first = np.cumsum(size) - size
        codes = words.indices.to_numpy(zero_copy_only=False)
        codes = np.column_stack([core[codes], tail[codes]]).ravel()
        length = size[codes]
        at = np.concatenate([[0], np.cumsum(length)])
        ids = pool[np.repeat(first[codes] - at[:-1], length) + np.arange(at[-1])]
        ends = at[2 * (bounds - bounds[0])]
        ids = np.insert(ids, ends[1:], np.uint32(end_id))
        return ids, ends + np.arange(len(ends))

    def _split(self, words: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(parts, core, tail): the different parts of ``words``, and where each word's two parts are.

        The tail is the punctuation after a word of letters, which is a pre-token of its own.
        """
        core = pc.utf8_rtrim(words, characters=_MARKS)
        core = pc.if_else(pc.utf8_is_alpha(core), pc.if_else(pc.string_is_ascii(core), pc.ascii_lower(core), core), words)
        cores = core.dictionary_encode()
        parts = cores.dictionary.to_pylist()
        tails, tail = {"": len(parts)}, np.full(len(words), len(parts))
        marks = pc.subtract(pc.binary_length(words), pc.binary_length(core)).to_numpy(zero_copy_only=False)
        for n in np.unique(marks[marks > 0]).tolist():
            some = np.flatnonzero(marks == n)
            ends = pc.utf8_slice_codeunits(words.take(pa.array(some)), -n).dictionary_encode()
            places = [tails.setdefault(t, len(parts) + len(tails)) for t in ends.dictionary.to_pylist()]
            tail[some] = np.array(places)[ends.indices.to_numpy(zero_copy_only=False)]
        return parts + list(tails), cores.indices.to_numpy(zero_copy_only=False), tail

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each part."""
        out = list(map(self._known.get, parts))
        missing = [i for i, ids in enumerate(out) if ids is None]
        words = [parts[i] for i in missing]
        new = self._encode_new(words)
        for i, ids in zip(missing, new, strict=True):
            out[i] = ids
        if len(self._known) < self._remembered:
            self._known.update(zip(words, new, strict=True))
        return out

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Words of letters are encoded together and cut at the tokens that end a word."""
        out: dict[str, bytes] = {}
        letters = [w for w in words if w.isalpha()]
        for i in range(0, len(letters), 20_000):
            some = letters[i : i + 20_000]
            ids = np.array(self._tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            cuts = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
            if len(cuts) == len(some):
                data = ids.tobytes()
                out.update(zip(some, (data[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)), strict=True))
        rest = [w for w in words if w not in out]
        coded = self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        out.update((w, np.array(x.ids, "<u4").tobytes()) for w, x in zip(rest, coded, strict=True))
        return [out[w] for w in words]


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; tasks that follow on the same worker share its known words."""
    return TextEncoder(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, chars: int = 12_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``chars`` bytes of text, so that long texts do not add up in memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // chars
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
