"""Helpers for locating and reading the vocabulary files of trained tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The file's content is shipped with every task, so executors do not need a local copy.
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Resolve `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_file(path: str | Path) -> bytes:
    """Read a local file on the driver, raising `ValueError` if it exceeds `MAX_FILE_BYTES`."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()
