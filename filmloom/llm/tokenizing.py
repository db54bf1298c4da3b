"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from filmloom.llm.kernels import apply_kernel, columns, sanitize_text
from filmloom.llm.ragged import Ragged, ranges
from filmloom.llm.words import split_words

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 1
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_DTYPE = np.dtype("<u4")
# Each distinct word is encoded once per chunk, so larger chunks are faster but use more memory.
CHUNK_BYTES = 12 << 20
_TEXT_BATCH_SIZE = 256
_WORDS_PER_CALL = 32

_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Latin letters followed by punctuation that cannot start a contraction or a special token.
_SIMPLE_WORD_PATTERN = f"^{_LETTERS_PATTERN}[!-&(-/:;?]*$"
_PUNCTUATION = '!"#$%&()*+,-./:;?'
# Detects whether a tokenizer is sensitive to whitespace or case, or merges words with punctuation.
_PROBE_TEXT = " The  Quick,\tbrown\nFOX!! (It's 42nd) naïve Éclair... 東京 é, x.y? ok; a-b $$$ \r\n"

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, defaulting to the word-level BPE in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, lengths = [np.empty(0, TOKEN_DTYPE)], []
    for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXT_BATCH_SIZE):
        rows = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(rows), TOKEN_DTYPE))
        lengths += map(len, rows)
    return Ragged.of_lengths(np.concatenate(ids), np.array(lengths, np.int64))


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Build a boolean mask, indexed by token ID, of tokens with the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_end[
        [id_ for token, id_ in vocabulary.items() if suffix and token.endswith(suffix)]
    ] = True
    return is_end


def _encode_vocabulary(
    tokenizer: Tokenizer, word_ends: np.ndarray, words: pa.Array
) -> Ragged:
    """Encode each word as a row of token IDs.

    Alphabetic words are encoded together, which halves their cost, and split at end-of-word tokens.
    """
    is_alpha = pc.match_substring_regex(words, f"^{_LETTERS_PATTERN}$").to_numpy(
        zero_copy_only=False
    )
    alpha_words = words.filter(is_alpha).cast(pa.string())
    word_batches = Ragged(
        alpha_words,
        np.append(np.arange(0, len(alpha_words), _WORDS_PER_CALL), len(alpha_words)),
    )
    ids = _encode_whole(tokenizer, pc.binary_join(word_batches.to_lists(), " ")).values
    alpha_ids = Ragged(ids, np.append(0, np.flatnonzero(word_ends[ids]) + 1))
    if len(alpha_ids) != len(alpha_words):
        return _encode_whole(tokenizer, words)
    all_ids = Ragged.stack(
        [_encode_whole(tokenizer, words.filter(~is_alpha)), alpha_ids]
    )
    return all_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))


def _encode_by_words(
    tokenizer: Tokenizer, word_ends: np.ndarray, texts: pa.Array
) -> Ragged:
    """Encode texts by tokenizing each distinct word once.

    Several times faster than `_encode_whole`, and equivalent if the tokenizer ignores whitespace
    and case.
    """
    words = split_words(texts)
    lowercased = pc.ascii_lower(words.vocabulary)
    separated = pc.replace_substring_regex(lowercased, f"[{_PUNCTUATION}]+$", r" \0")
    is_simple = pc.match_substring_regex(words.vocabulary, _SIMPLE_WORD_PATTERN)
    parts = split_words(pc.if_else(is_simple, separated, words.vocabulary))
    ids_by_word = parts.codes.expand(
        _encode_vocabulary(tokenizer, word_ends, parts.vocabulary)
    )
    row_batches = np.array_split(
        np.arange(len(texts)), len(texts) // _TEXT_BATCH_SIZE + 1
    )
    return Ragged.stack(
        [words.codes.take(rows).expand(ids_by_word) for rows in row_batches]
    )


def _select_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Ragged]:
    text_encoder = partial(_encode_whole, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    word_encoder = partial(_encode_by_words, tokenizer, _build_word_end_mask(tokenizer))
    return (
        word_encoder
        if np.array_equal(word_encoder(probe).values, text_encoder(probe).values)
        else text_encoder
    )


def _encode_pieces(
    encode: Callable[[pa.Array], Ragged], capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = encode(texts)
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    n_tokens = encoded.lengths + 1
    n_pieces = -(-n_tokens // capacity)
    piece_index = ranges(np.zeros_like(n_pieces), n_pieces)
    length = np.minimum(
        np.repeat(n_tokens, n_pieces) - piece_index * capacity, capacity
    )
    fields = columns(
        piece=piece_index.astype(np.int32),
        start=piece_index * capacity,
        length=length,
        ids=Ragged.of_lengths(ids, length).to_bytes(),
    )
    return Ragged.of_lengths(fields, n_pieces).to_lists()


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize `docs` into pieces of at most `capacity` tokens.

    Each `text` is encoded in full and followed by `end_id`, so null or empty text yields one token.
    Only documents longer than `capacity` are split, into full pieces and a remainder. Each row
    yields its own pieces, even if its `doc_id` is null or duplicated. Other columns are ignored.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit).
    """
    kernel = partial(_encode_pieces, _select_encoder(tokenizer), capacity, end_id)
    pieces = apply_kernel(
        kernel, _PIECES_SCHEMA, sanitize_text(), chunk_bytes=CHUNK_BYTES
    )
    return docs.select("doc_id", inline(pieces))
