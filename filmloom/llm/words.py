"""Batch word tokenization. Expensive operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from filmloom.llm.ragged import Ragged


class Words(NamedTuple):
    """Dictionary-encoded tokens: one row of `codes` per text, indexing into `vocabulary`."""

    codes: Ragged
    vocabulary: pa.Array

    def hashes(self) -> Ragged:
        """Return one row of 64-bit token hashes per text. Hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return self.codes.with_values(hashes[self.codes.values])


def _dictionary_encode(tokens: pa.ListArray) -> Words:
    encoded = tokens.flatten().dictionary_encode()
    codes = Ragged.of_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return Words(
        codes if non_empty.all() else codes.where(non_empty[codes.values]),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of Unicode letters, marks and digits."""
    tokens = split_words(pc.utf8_lower(texts))
    subtokens = _dictionary_encode(
        pc.split_pattern_regex(tokens.vocabulary, r"[^\pL\pM\pN]+")
    )
    return Words(tokens.codes.expand(subtokens.codes), subtokens.vocabulary)


def odd_multipliers(namespace: str, count: int) -> np.ndarray:
    """Return fixed pseudorandom odd 64-bit multipliers for hashing a sequence as a weighted sum."""
    multipliers = [
        xxhash.xxh3_64_intdigest(namespace.encode(), seed) | 1 for seed in range(count)
    ]
    return np.array(multipliers, np.uint64)
