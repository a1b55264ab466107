"""Encode batches of text as token ids, using a cache to tokenize each distinct word only once."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from showtally.llm.batches import to_list_array, lengths_to_offsets

_MAX_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 256
# Words that start with a space and end in a letter, number or punctuation mark can be concatenated
# without tokens merging across word boundaries.
_CHAINABLE = r"(?s)^ .*[\pL\pN\pP]$"
_BREAKS = " \n,.;:!?"
# Latin, Greek and Cyrillic letters, each one or two bytes in UTF-8.
_LETTERS = [letter.encode() for letter in map(chr, range(0x500)) if letter.isalpha()]


class BatchEncoder:
    """Batch encoder that exactly matches a ``tokenizers`` definition, adding no special tokens.

    A byte-level tokenizer pre-tokenizes its input into words before applying merges, so a word's
    ids are independent of context and can be cached. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_into_words(json.loads(tokenizer_json))
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Texts must not be null."""
        if not self._by_word:
            return [self._ids_of(text.as_py()) for text in texts]
        words, first_word_indices = _split_into_words(texts)
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        flat_ids = ids.values.to_numpy()
        text_offsets = ids.offsets.to_numpy()[first_word_indices]
        return [flat_ids[start:end] for start, end in pairwise(text_offsets.tolist())]

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's cache index. Words must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        can_concat = pc.match_substring_regex(words, _CHAINABLE).to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (can_concat, self._encode_chained),
            (~can_concat, self._encode_singly),
        ):
            if len(misses := np.flatnonzero(mask & (cache_indices < 0))):
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._ids = pa.concat_arrays([self._ids, encode(words.take(misses))])
                self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices

    def _encode_singly(self, words: pa.Array) -> pa.ListArray:
        return to_list_array([self._ids_of(word) for word in words.to_pylist()])

    def _encode_chained(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated chunks of words, then split the ids per word by byte offset."""
        data, byte_offsets = _get_bytes_and_offsets(words)
        chunk_offsets = np.append(
            byte_offsets[:-1:_WORDS_PER_CALL], byte_offsets[-1]
        ).tolist()
        chunks = (
            data[start:end].tobytes().decode() for start, end in pairwise(chunk_offsets)
        )
        ids = np.concatenate([self._ids_of(chunk) for chunk in chunks])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _splits_into_words(config: dict) -> bool:
    """Return True if no token can span a word boundary produced by :func:`_split_into_words`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"][0] in "<["
            and set(token["content"]).isdisjoint(_BREAKS)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries where a byte-level tokenizer is guaranteed to split.

    Splits occur between a letter and a following delimiter, and before a space followed by a
    letter. Returns the words and the index of each text's first word.
    """
    is_letter_end, is_letter_start = np.zeros((2, 256, 256), bool)
    for letter in _LETTERS:
        is_letter_end[..., *letter] = is_letter_start[*letter] = True
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[text_offsets] = True

    delimiter_idx = np.flatnonzero(
        np.isin(np.arange(256), list(_BREAKS.encode()))[data]
    )
    padded = np.pad(data, 2)
    after_letter = is_letter_end[padded[delimiter_idx], padded[1:][delimiter_idx]]
    before_letter = (
        is_letter_start[padded[3:][delimiter_idx], padded[4:][delimiter_idx]]
        & ~is_word_start[1:][delimiter_idx]
    )
    is_word_start[
        delimiter_idx[after_letter | before_letter & (data[delimiter_idx] == ord(" "))]
    ] = True

    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the byte offsets that delimit them."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")[0]
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets
