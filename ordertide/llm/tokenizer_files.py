"""Helpers for reading JSON definition files from the ``tokenizers`` library."""

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Vocabularies store these bytes as is and map all other bytes to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
ALIAS_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 256))
BYTE_TO_ALIAS = {byte: alias for alias, byte in ALIAS_TO_BYTE.items()}


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition, resolving relative paths against ``TOKENIZER_DIR`` if set.

    Only the driver reads the file; it sends executors the parts they need.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
