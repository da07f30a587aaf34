"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendlens.llm.batches import (
    block_slices,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    text_slices,
)

# Words are deduplicated before tokenization within batches of this size.
WORD_DEDUP_BATCH_BYTES = 16 * 2**20
_WORDS_PER_BATCH = 250_000
_BYTES_PER_CALL = 2**16

# A run of Latin-1 letters with optional trailing punctuation.
_SIMPLE_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
# Byte-level vocabularies map unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES) if byte != 0x20
}
_PROBE_TEXT = (
    "The  quick\tBrown\nÉTÉ, größer!? día. é it's 1234 (x) 日本 <|endoftext|>a b "
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Batch encoder that produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer ignores case and whitespace, a text can be encoded word by word, so each
    distinct word is encoded only once. A probe text detects whether this holds. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids, _ = next(self._encode_by_word(pa.array([_PROBE_TEXT])))
        self.works_by_word = ids.tolist() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and per-text token counts for consecutive batches of texts."""
        if self.works_by_word:
            for rows in text_slices(texts, WORD_DEDUP_BATCH_BYTES):
                yield from self._encode_by_word(texts[rows])
                release_memory()
        else:
            for rows in text_slices(texts):
                ids = [self._encode_whole(text) for text in texts[rows].to_pylist()]
                yield np.fromiter(chain(*ids), np.uint32), np.fromiter(
                    map(len, ids), np.int64
                )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        distinct_words, word_indices, word_bounds = _dictionary_encode_words(texts)
        release_memory()
        ids, counts = self._encode_words(distinct_words)
        starts = sizes_to_offsets(counts)
        for rows in block_slices(np.diff(word_bounds), _WORDS_PER_BATCH):
            bounds = word_bounds[rows.start : rows.stop + 1]
            batch_indices = word_indices[bounds[0] : bounds[-1]]
            sizes = counts[batch_indices]
            yield ids[concat_ranges(starts[batch_indices], sizes)], np.diff(
                sizes_to_offsets(sizes)[bounds - bounds[0]]
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word counts. Simple words are encoded in two parts."""
        letters, remainders = _split_simple_words(words)
        release_memory()
        ids, counts = array("I"), array("q")
        for rows in text_slices(letters.dictionary, _BYTES_PER_CALL):
            self._add_letter_runs(letters.dictionary[rows].to_pylist(), ids, counts)
        for rows in text_slices(remainders.dictionary, _BYTES_PER_CALL):
            self._add_any_words(remainders.dictionary[rows].to_pylist(), ids, counts)

        index_pairs = [
            letters.indices.to_numpy(),
            remainders.indices.to_numpy() + len(letters.dictionary),
        ]
        index_pairs = np.stack(index_pairs, axis=1)
        sizes = np.asarray(counts)[index_pairs]
        positions = concat_ranges(
            sizes_to_offsets(counts)[index_pairs].ravel(), sizes.ravel()
        )
        return np.asarray(ids)[positions], sizes.sum(axis=1)

    def _add_letter_runs(self, words: list[str], ids: array, counts: array) -> None:
        """Apply BPE directly to lowercase words, which need no normalization or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        for word in (
            " ".join(words)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_CODEPOINT)
            .split(" ")
        ):
            tokens = tokenize(word)
            ids.extend([token.id for token in tokens])
            counts.append(len(tokens))

    def _add_any_words(self, words: list[str], ids: array, counts: array) -> None:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoded.ids)
        counts.extend(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(words)).tolist()
        )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's dictionary index, and each text's word offsets."""
    chunks, counts = [], []
    for rows in text_slices(texts):
        words = pc.ascii_split_whitespace(texts[rows])
        chunks.append(words.flatten().dictionary_encode())
        counts.append(words.value_lengths().to_numpy())
    unified_chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    word_indices = np.concatenate(
        [chunk.indices.to_numpy() for chunk in unified_chunks]
    )
    return (
        unified_chunks[0].dictionary,
        word_indices,
        sizes_to_offsets(np.concatenate(counts)),
    )


def _split_simple_words(
    words: pa.Array,
) -> tuple[pa.DictionaryArray, pa.DictionaryArray]:
    """Split each word into lowercased letters (empty unless the word is simple) and a remainder."""
    parts = pc.extract_regex(words, _SIMPLE_WORD_PATTERN)
    letters = pc.utf8_lower(pc.struct_field(parts, "letters").fill_null(""))
    remainders = pc.coalesce(pc.struct_field(parts, "marks"), words).dictionary_encode()
    release_memory()
    return letters.dictionary_encode(), remainders
