"""Batch byte-level BPE tokenization, several times faster than encoding each text separately.

Texts are split at spaces that no token can span, and each distinct chunk is encoded once. Short
Latin-script chunks use tiktoken with the same vocabulary; all others use the original tokenizer.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hostsieve.llm.words import RaggedArray, utf8_bytes

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# A chunk without '<' cannot contain a special token.
_PLAIN_CHUNK_PATTERN = r"\A[^<\x{250}-\x{10FFFF}]{1,64}\z"
_CHUNKS_PER_BATCH = 50_000


def read_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read and validate a `tokenizers` JSON file from `directory` (default: the TOKENIZER_DIR env variable)."""
    definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )
    if not is_plain or any(
        "<" not in token["content"] or " " in token["content"]
        for token in config["added_tokens"]
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    return definition


class ByteBpe:
    """Byte-level BPE encoder that returns the same IDs as `tokenizers` with `add_special_tokens=False`."""

    def __init__(self, definition: str):
        self.general = Tokenizer.from_str(definition)
        non_printable = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
        codepoint_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        vocabulary = self.general.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self.plain = tiktoken.Encoding(
            "plain", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = utf8_bytes(texts)
        offsets = _chunk_bounds(text_bytes)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes.values)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        ).dictionary_encode()
        batch_starts = range(0, max(len(chunks.dictionary), 1), _CHUNKS_PER_BATCH)
        encoded = pa.concat_arrays(
            [
                self._encode_each(chunks.dictionary.slice(i, _CHUNKS_PER_BATCH))
                for i in batch_starts
            ]
        )
        ids = encoded.take(chunks.indices)
        return RaggedArray(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_bytes.bounds)],
        )

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        plain_mask = (
            pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = [
            (
                self.plain.encode_ordinary(chunk)
                if is_plain
                else self.general.encode(chunk, add_special_tokens=False).ids
            )
            for chunk, is_plain in zip(
                chunks.to_numpy(zero_copy_only=False), plain_mask
            )
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _chunk_bounds(text_bytes: RaggedArray) -> np.ndarray:
    """Return chunk offsets: text boundaries, and each space that follows visible ASCII or precedes a-z."""
    prev_byte = text_bytes.values[:-2]
    byte = text_bytes.values[1:-1]
    next_byte = text_bytes.values[2:]
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    precedes_letter = (next_byte >= ord("a")) & (next_byte <= ord("z"))
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[1 : 1 + len(byte)] = (byte == ord(" ")) & (
        follows_visible | precedes_letter
    )
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)
