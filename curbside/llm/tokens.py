"""Token counting and encoding with a byte-level BPE vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken
from pyspark.sql import Column

from curbside.llm.texts import decoded, map_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""GPT-2-style pre-tokenization pattern. BPE merges never cross match boundaries."""

MAX_CHUNK_CHARS = 10_000
"""BPE merging is quadratic in pre-token length, so long words and whitespace runs are split into chunks of this size."""

# Split at the end of a word, which leaves tokenization unchanged. Fall back to a hard split if none is in range.
_CHUNK_PATTERN = re.compile(
    rf".{{1,{MAX_CHUNK_CHARS}}}\Z|.{{0,{MAX_CHUNK_CHARS - 1}}}\S(?=[ \n])|.{{{MAX_CHUNK_CHARS}}}",
    re.DOTALL,
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks. They are serialized with the tasks, so only the driver needs the rank file."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        """The end-of-text (EOT) token id appended to every document: the highest rank plus one."""
        return max(self.ranks.values()) + 1

    def count(self, text: Column | str) -> Column:
        """Count all tokens in a text, including EOT. Null and empty texts count as 1."""
        return map_texts(
            text,
            lambda texts: [
                sum(map(len, self._stretches(t))) + 1 for t in decoded(texts)
            ],
            "long",
        )

    def encode(self, text: Column | str) -> Column:
        """Return all token ids of a text, followed by EOT. Null and empty texts encode to EOT only."""
        eot_id = self.end_of_text

        def encode_batch(texts: list[bytes]) -> list[list[int]]:
            return [
                [*(token for ids in self._stretches(text) for token in ids), eot_id]
                for text in decoded(texts)
            ]

        return map_texts(text, encode_batch, "array<int>")

    def _stretches(self, text: str) -> Iterator[list[int]]:
        return map(self._encoding.encode_ordinary, _CHUNK_PATTERN.findall(text))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
