"""Read the vocabulary file of a public tokenizer."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from `folder`, which defaults to the TOKENIZER_DIR environment variable.

    Only the machine that submits the job reads the file; the vocabulary is shipped to executors with their tasks.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return Path(folder, name).read_bytes()
