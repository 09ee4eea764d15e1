"""Token ids of whole texts, for tokenizers that lower-case, drop blanks and mark word ends.

Most time goes into words seen for the first time.  The tokenizer's normalizer and splitting pattern do
nothing to a plain lower-case word, so such words go to its byte-pair model without them, many at once,
and all ids are remembered by word, from one task of a worker to the next.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Remembered words, and as many other strings; those not met for the longest time are forgotten first.
KNOWN_WORDS = 500_000

#: Bytes of ids remembered for each of these, on average, so that long strings do not fill the memory.
BYTES_A_WORD = 40

#: About how much text is split into words at once; one text always is.
BYTES_AT_ONCE = 8_000_000

#: A word and the signs that may follow it and never join it; an apostrophe can.
WORD_AND_MARKS = r"^(?P<word>\pL+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder for a tokenizer file's content, the same one for all tasks that a worker runs in turn."""
    return WordEncoder(tokenizer)


class WordEncoder:
    """Encodes texts with the tokenizer given by the content of its file, without special tokens."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full, self.plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.others = KnownIds(self._word_ids), KnownIds(self._other_ids)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return next(self.encode(pa.array([text])))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none.  Each different word is looked up once for many texts."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for first, last in pairwise([*cuts, len(texts)]):
            chunks = pc.split_pattern(pc.replace_substring(texts[first:last], "\n", " "), " ")
            words = chunks.flatten().dictionary_encode()
            ids = self._ids(words.dictionary).take(words.indices)
            ends = np.append(0, np.cumsum(pc.binary_length(ids)))[chunks.offsets.to_numpy()].tolist()
            joined = memoryview(ids.buffers()[2] or b"")
            yield from (joined[start:end].tobytes() for start, end in pairwise(ends))

    def _ids(self, chunks: pa.Array) -> pa.Array:
        """The ids of each of some different ``chunks``: those of its plain word, if any, then those of the rest."""
        parts = pc.extract_regex(chunks, WORD_AND_MARKS)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        foreign = np.flatnonzero(~pc.string_is_ascii(chunks).to_numpy(zero_copy_only=False))
        # A dotted capital I has two characters in lower case.
        normal = [unicodedata.is_normalized("NFC", c) and "İ" not in c for c in chunks.take(foreign).to_pylist()]
        plain[foreign] &= np.array(normal, bool)
        words = self.words(pc.if_else(plain, pc.utf8_lower(parts.field("word")), None))
        rest = self.others(pc.if_else(plain, parts.field("marks"), chunks))
        return pc.binary_join_element_wise(words, rest, pa.scalar(b"", words.type), null_handling="replace")

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 100):
            ids = np.array(self.plain.encode_batch_fast([" ".join(words[at : at + 100])], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            yield from map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))

    def _other_ids(self, chunks: list[str]) -> Iterator[bytes]:
        for chunk in chunks:
            yield np.array(self.full.encode_batch_fast([chunk], add_special_tokens=False)[0].ids, "<u4").tobytes()


class KnownIds:
    """Remembers the ids of strings, in Arrow arrays, as these take a small part of a dict's memory."""

    def __init__(self, encode: Callable[[list[str]], Iterator[bytes]]):
        self.encode = encode
        self.strings, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __call__(self, strings: pa.Array) -> pa.Array:
        """The ids of each string, null for null; ``encode`` gives those that are not remembered."""
        strings = strings.dictionary_encode()
        met = strings.dictionary
        at = pc.index_in(met, self.strings)
        new = pa.array(self.encode(met.filter(at.is_null()).to_pylist()), self.ids.type)
        ids = pc.replace_with_mask(self.ids.take(at), at.is_null(), new)
        older = np.ones(len(self.ids), bool)
        older[at.drop_null()] = False
        known = pa.concat_arrays([ids, self.ids.filter(older)])
        fit = int(np.searchsorted(np.cumsum(pc.binary_length(known)), KNOWN_WORDS * BYTES_A_WORD, "right"))
        self.strings = pa.concat_arrays([met, self.strings.filter(older)])[: min(fit, KNOWN_WORDS)]
        self.ids = known[: min(fit, KNOWN_WORDS)]
        return ids.take(strings.indices)
