"""Token ids of whole texts, in which each distinct word of a batch is tokenized once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Parts of words tokenized at once.
PARTS = 20_000
# Letters and then ASCII punctuation: a token never spans both.
_SIMPLE = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\\[-`{-~]*)$"


@lru_cache(maxsize=1)
def _load(path: str) -> tuple:
    """The tokenizer, one for parts of words, the type of an id, and which ids close a word; a worker's tasks share them."""
    # Spark runs a task per core already; the library reads this before its first batch.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

    tokenizer = Tokenizer.from_file(path)
    # For lower-case parts that are split already, without the full one's search for borders.
    parts = Tokenizer(tokenizer.model)
    parts.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary, suffix = tokenizer.get_vocab(), tokenizer.model.end_of_word_suffix
    closes = np.zeros(max(vocabulary.values()) + 1, bool)
    closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return tokenizer, parts, np.dtype("<u2" if len(closes) <= 1 << 16 else "<u4"), closes


class WordTokenizer:
    """Ids by a byte-level tokenizer for lower-case words that drops white space and marks the last token of a word.

    ``path`` names a file for the tokenizers library.  Such a tokenizer never
    looks across white space, nor from letters to the punctuation after them,
    so texts are put together from parts that are tokenized once a batch.
    """

    def __init__(self, path: str):
        self.tokenizer, self.parts, self.kind, self.closes = _load(path)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each UTF-8 text as little-endian integers of type ``kind``; a null has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        # The ids of a text's words lie side by side already.
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        return _binary(_offsets(ids)[starts], ids.buffers()[2])

    def _word_ids(self, words: pa.StringArray) -> pa.Array:
        """The ids of distinct words; those of letters and punctuation are put together from their parts."""
        try:
            words.validate(full=True)
        except pa.ArrowInvalid:
            words = pa.array([word.decode("utf-8", "replace") for word in words.view(pa.binary()).to_pylist()], pa.string())
        letters, marks = pc.extract_regex(words, _SIMPLE).flatten()
        parts = pa.concat_arrays([pc.utf8_lower(letters), marks]).dictionary_encode()
        ids = self._part_ids(parts.dictionary).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")
        others = words.filter(ids.is_null()).to_pylist()
        found = [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        return pc.replace_with_mask(ids, ids.is_null(), pa.array(found, pa.binary()))

    def _part_ids(self, parts: pa.StringArray) -> pa.Array:
        """The ids of distinct lower-case parts, many of them tokenized as one text; an empty part has none."""
        filled = pc.binary_length(parts).to_numpy(zero_copy_only=False) > 0
        texts, found, sizes = parts.filter(pa.array(filled)).to_pylist(), [], []
        for i in range(0, len(texts), PARTS):
            some = texts[i : i + PARTS]
            ids = np.array(self.parts.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.kind)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(some):
                raise ValueError("the tokenizer doesn't mark the ends of words")
            found.append(ids.tobytes())
            sizes.append(np.diff(ends, prepend=0) * self.kind.itemsize)
        offsets = np.zeros(len(parts) + 1, np.int64)
        offsets[1:][filled] = np.concatenate([[], *sizes])
        return _binary(offsets.cumsum(), pa.py_buffer(b"".join(found)))


def _binary(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), data])


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
