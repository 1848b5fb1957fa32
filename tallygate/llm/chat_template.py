"""Render chat turns as text and as token ids with a loss mask."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import tiktoken

from tallygate.errors import ConfigError

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for GPT-2-style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs overflow the tokenizer's stack, so encode long texts in chunks, split at word boundaries if possible.
_CHUNK_PATTERN = re.compile(
    r".{1,100000}\Z|.{1,100000}(?<=\S)(?=\s)|.{100000}", re.DOTALL
)


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a local BPE rank file, from TOKENIZER_DIR by default. Its contents ship to executors with the tasks."""
    file = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY))
    if not file.is_file():
        raise ConfigError(
            f"There is no vocabulary {file}. Pass a rank file or set TOKENIZER_DIR."
        )
    return file.read_bytes()


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``start``, role, newline, text, ``end``, newline.

    The two special tokens take the next ids after the vocabulary. Special token strings inside a message are encoded
    as ordinary text, so a message cannot inject a turn into the token ids.
    """

    ranks: bytes = field(repr=False)
    """The vocabulary, with one base64-encoded token and its id per line."""
    split_pattern: str = SPLIT_PATTERN
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        max_rank = max(ranks.values())
        special_ids = {self.start: max_rank + 1, self.end: max_rank + 2}
        return tiktoken.Encoding(
            "chat",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

    def encode(self, text: str) -> list[int]:
        ids = []
        for chunk in _CHUNK_PATTERN.findall(text):
            ids += self.encoding.encode_ordinary(chunk)
        return ids

    def render(
        self, turns: Iterable[Mapping[str, str]]
    ) -> tuple[str, list[int], list[bool]]:
        """Return the text, token ids and loss mask. The mask is true on the text and end token of ``trained_roles``."""
        start_id, end_id = map(
            self.encoding.encode_single_token, (self.start, self.end)
        )
        separator = self.encode("\n")
        rendered, ids, mask = [], [], []
        for turn in turns:
            role, text = turn["role"], turn["text"]
            header = [start_id, *self.encode(f"{role}\n")]
            body = [*self.encode(text), end_id]
            rendered.append(f"{self.start}{role}\n{text}{self.end}\n")
            ids += header + body + separator
            mask += (
                [False] * len(header)
                + [role in self.trained_roles] * len(body)
                + [False] * len(separator)
            )
        return "".join(rendered), ids, mask
