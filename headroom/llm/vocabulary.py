"""Readers for byte-level BPE tokenizer vocabularies."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from headroom.errors import MissingInputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex used by GPT-2 and related models. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token bytes indexed by ID, and ``merges`` as rows of (left ID, right ID, rank, merged ID).

    Every single byte has a token. Unused IDs map to ``None``.
    """

    tokens: list[bytes | None]
    merges: np.ndarray


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingInputError(
            f"Give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)


def read_ranks(path: str) -> Vocabulary:
    """Read a tiktoken rank file.

    Two tokens can merge if their concatenation is also a token, and the merge takes its rank.
    """
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    return _build_vocabulary(ids, merges)


def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a plain byte-level BPE file from Hugging Face tokenizers, with merges in rank order."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or config["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # Printable Latin-1 bytes other than space map to themselves; the rest map to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    byte_decoder = dict(enumerate(remapped, start=0x100))
    ids = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return _build_vocabulary(
        {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in ids.items()
        },
        [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)],
    )


def _build_vocabulary(token_to_id: dict[bytes, int], merges: list[tuple]) -> Vocabulary:
    if any(bytes([byte]) not in token_to_id for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
    return Vocabulary(tokens, np.array(merges, np.int32).reshape(-1, 4))
