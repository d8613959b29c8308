"""Array-based tokenization and n-gram extraction for a block of texts.

Texts are lowercased (A-Z only) and split on ASCII whitespace. An end token terminates each text and
also serves as the context for the next text's first word; no n-gram extends back past it. Words and
n-grams are identified by 64-bit hashes that are consistent across blocks.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadloom.llm.grouping import Groups

END = 0
# Uppercase, so it cannot collide with any word in lowercased text.
END_WORD = "END"
NO_GRAM = 0
# An odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordGroups(NamedTuple):
    """Tokens grouped by word. Behaves like :class:`Groups`, but avoids sorting the tokens."""

    keys: np.ndarray
    by_key: np.ndarray
    tokens: np.ndarray

    def firsts(self) -> np.ndarray:
        first_positions = np.full(len(self.keys), len(self.tokens))
        np.minimum.at(first_positions, self.tokens, np.arange(len(self.tokens)))
        return first_positions[self.by_key]

    def arranged(self, values: np.ndarray) -> np.ndarray:
        return values

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.tokens, values).astype(np.int64)[self.by_key]

    def spread(self, values: np.ndarray) -> np.ndarray:
        by_word = np.empty_like(values)
        by_word[self.by_key] = values
        return by_word.take(self.tokens)

    def at_firsts(self, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.tokens), values.dtype)
        result[self.firsts()] = values
        return result


@dataclass(frozen=True)
class TokenBlock:
    """Texts concatenated into one stream of ``tokens``, which index the hashes in ``words``."""

    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenBlock":
        """Tokenize one or more texts. Frequent words get small IDs, which compress better."""
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), END_WORD, " "
        )
        stream = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(terminated)
        ).flatten()
        encoded = stream.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        tokens = encoded.indices.to_numpy()
        rarity = (64 - np.log2(np.bincount(tokens))).astype(np.uint8)
        rarity[tokens[-1]] = 0
        hash_order = Groups.of(word_hashes).order
        order = hash_order[np.argsort(rarity[hash_order], kind="stable")]
        token_ids = np.empty(len(order), np.int32)
        token_ids[order] = np.arange(len(order))
        return cls(word_hashes[order], token_ids.take(tokens))

    def lengths(self) -> np.ndarray:
        """Return the token count of each text, including its end token."""
        return np.diff(np.flatnonzero(self.tokens == END), prepend=-1)

    def at_place(self, offset: int) -> np.ndarray:
        """Return the stream index of each text's token at the zero-based ``offset``, if any."""
        lengths = self.lengths()
        return (np.cumsum(lengths) - lengths + offset)[
            (offset >= 0) & (offset < lengths)
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        lengths = self.lengths()
        return np.add.reduceat(values, np.cumsum(lengths) - lengths)

    def hashes(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token; use :data:`NO_GRAM` if the context is too short."""
        hashes = word_hashes = self.words.take(self.tokens)
        for _ in range(order - 1):
            hashes = np.roll(hashes, 1)
            hashes *= _HASH_MULTIPLIER
            hashes.byteswap(inplace=True)
            hashes ^= word_hashes
        for offset in range(order - 2):
            hashes[self.at_place(offset)] = NO_GRAM
        return hashes

    def repeats(self, order: int, max_distance: int) -> np.ndarray:
        """Count each text's n-grams that also occur in it up to ``max_distance`` tokens earlier."""
        hashes = self.hashes(order)
        lengths = self.lengths()
        positions = Groups.of(hashes).order
        gaps = np.diff(positions)
        candidates = np.flatnonzero((gaps > 0) & (gaps <= max_distance))
        earlier = positions.take(candidates)
        later = positions.take(candidates + 1)
        end_offsets = np.cumsum(lengths)
        text_ids = np.searchsorted(end_offsets, later, side="right")
        is_same_ngram = (hashes[earlier] == hashes[later]) & (hashes[later] != NO_GRAM)
        is_same_text = earlier >= (end_offsets - lengths)[text_ids]
        return np.bincount(
            text_ids[is_same_ngram & is_same_text], minlength=len(lengths)
        )

    def grams(self, order: int) -> Groups | WordGroups:
        """Group token positions by the n-gram of the given order that ends at each one."""
        if order > 1:
            return Groups.of(self.hashes(order))
        hash_order = Groups.of(self.words).order
        return WordGroups(self.words[hash_order], hash_order, self.tokens)
