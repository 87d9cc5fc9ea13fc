"""Batch-encode texts to token ids using a ``tokenizers`` file."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from landfall.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_SHORT_WORD_BYTES = 128


def default_tokenizer_file() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """A tokenizer loaded lazily from a path that must be accessible on every executor.

    No special tokens are added, and special token strings in the input are encoded as plain text.

    Byte-level BPE never merges across the space before a word, so for these models each distinct
    word in a batch is encoded only once. Short words use ``tiktoken``, which applies the same
    merges several times faster. Other models fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._byte_pairs is None:
            ids, sizes = self._encode_each(texts)
            return ids, sizes_to_offsets(sizes)

        data, text_offsets = to_byte_buffer(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
            data[1:]
        ]
        is_boundary = is_word_start.copy()
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        words = dict_encoded.dictionary
        indices = dict_encoded.indices.to_numpy()

        use_fast_path = np.zeros(len(words), bool)
        use_fast_path[indices] = is_word_start[boundaries[:-1]]
        word_lengths = pc.binary_length(words).to_numpy()
        use_fast_path &= (word_lengths > 1) & (word_lengths <= _SHORT_WORD_BYTES)
        sizes, starts = np.zeros((2, len(words)), np.int64)
        fast_ids, sizes[use_fast_path] = self._encode_joined(
            words.filter(use_fast_path)
        )
        fallback_ids, sizes[~use_fast_path] = self._encode_each(
            words.filter(~use_fast_path).cast(pa.large_string())
        )
        starts[use_fast_path] = sizes_to_offsets(sizes[use_fast_path])[:-1]
        starts[~use_fast_path] = sizes_to_offsets(sizes[~use_fast_path])[:-1] + len(
            fast_ids
        )

        ids = np.concatenate([fast_ids, fallback_ids])[
            concat_ranges(starts[indices], sizes[indices])
        ]
        return (
            ids,
            sizes_to_offsets(sizes[indices])[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        id_lists = pa.array(ids_per_text, pa.large_list(pa.uint32()))
        return id_lists.values.to_numpy(), np.diff(id_lists.offsets.to_numpy())

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words as one string, then count tokens per word by byte offset."""
        encoding, token_lengths = self._byte_pairs
        data, offsets = to_byte_buffer(words)
        ids = np.array(encoding.encode_ordinary(data.tobytes().decode()), np.uint32)
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_pairs(self) -> tuple[tiktoken.Encoding, np.ndarray] | None:
        """The ``tiktoken`` encoding and token byte lengths, or None if not plain byte-level BPE."""
        with open(self.path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            return None
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        special_tokens = {token["content"] for token in spec["added_tokens"]}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        encoding = tiktoken.Encoding(
            self.path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, token_lengths


def _is_plain_byte_level(spec: dict) -> bool:
    """Check for standard byte-level pre-tokenization, no normalization and ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        spec["normalizer"]
        or "merges" not in model
        or any(model.get(name) for name in unsupported_options)
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in spec["added_tokens"])
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
