"""Load byte-level BPE vocabularies from rank files."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa

from venuelens.errors import SetupError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the default rank file. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding. A token's id is also its merge rank."""

    pattern: str
    byte_tokens: tuple[int, ...]
    spellings: pa.Table
    merges: pa.Table

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must include all 256 single-byte tokens.

        Two tokens can merge if their concatenated bytes are also a token.
        """
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise SetupError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = [
            {
                "token": ranks[token[:split]],
                "following": ranks[token[split:]],
                "merged": rank,
            }
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        merge_schema = pa.schema(
            dict.fromkeys(("token", "following", "merged"), pa.uint32())
        )
        token_strings = {
            "token": pa.array(ranks.values(), pa.uint32()),
            "spelling": [token.decode("latin-1") for token in ranks],
        }
        return cls(
            pattern,
            tuple(ranks[byte] for byte in single_bytes),
            pa.table(token_strings),
            pa.Table.from_pylist(merges, merge_schema),
        )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read one base64 token and rank per line, by default from `DEFAULT_FILE` in TOKENIZER_DIR."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise SetupError(
                f"Name a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of one."
            )
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_FILE}"
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary from a BPE-trained rank file. Only the driver needs access to the file."""
    return Vocabulary.from_ranks(read_ranks(path), pattern)
