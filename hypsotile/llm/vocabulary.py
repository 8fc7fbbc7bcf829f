"""Load published byte-level BPE vocabularies from token rank files."""

import base64
import os
from pathlib import Path

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank (token id) per line.

    The file is only needed on the driver. Defaults to the multilingual vocabulary under
    ``TOKENIZER_DIR``.
    """
    vocab_path = resolve_vocabulary_path(path, MULTILINGUAL)
    entries = (line.split() for line in vocab_path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{vocab_path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return ranks
