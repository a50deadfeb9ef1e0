"""Load subword vocabularies from public tokenizer files."""

import base64
import os
from pathlib import Path

# Environment variable pointing to the vocabulary directory, and the default file within it.
_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# WordPiece prefix for tokens that continue a word.
_CONTINUATION_PREFIX = b"##"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a vocabulary's tokens in ID order. Word-initial tokens have a leading space.

    The file holds ranked byte sequences (``.tiktoken``) or one WordPiece token per line
    (``.txt``). It is read on the driver, so executors need no copy. Defaults to the
    multilingual byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    if path is None and _TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set {_TOKENIZER_DIR_ENV_VAR} to its folder."
        )
    file = (
        Path(path) if path else Path(os.environ[_TOKENIZER_DIR_ENV_VAR], _DEFAULT_FILE)
    )
    if file.suffix == ".tiktoken":
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
        return [token for _, token in ranked]
    if file.suffix == ".txt":
        return [
            (
                token.removeprefix(_CONTINUATION_PREFIX)
                if token.startswith(_CONTINUATION_PREFIX)
                else b" " + token
            )
            for token in file.read_bytes().split()
        ]
    raise ValueError(f"{file.name} is neither a .tiktoken nor a .txt vocabulary.")
