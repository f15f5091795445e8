"""Byte-level BPE tokenization using a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from entreposto.llm.columns import null_to_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that byte-level BPE applies before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
_SPLIT_PATTERN = rf"{_WORDS}|\s+(?!\S)|\s+"
# A million consecutive whitespace characters overflow the regex stack, so long runs are split.
_MAX_WHITESPACE_RUN = 1 << 17
# The lookahead slows every match and only splits off the last whitespace character before a word.
# Pre-splitting the text at those positions produces the same tokens without it.
_PLAIN_PATTERN = rf"{_WORDS}|\s+"
_WHITESPACE = r"\t-\r \x85\xa0  -     　"
_BEFORE_LAST_WHITESPACE = re.compile(
    f"[{_WHITESPACE}](?=[{_WHITESPACE}][^{_WHITESPACE}])"
)


class Tokenizer:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file, by default under ``TOKENIZER_DIR``.

    Ranks are serialised with the job, so executors do not need the file. The ``end_of_text`` token
    is appended to every text, including null and empty ones. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        lines = map(bytes.split, path.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = len(self._ranks)
        self.id_type = np.min_scalar_type(
            max([self.end_of_text, *self._ranks.values()])
        )

    def encoding(self, pattern: str = _SPLIT_PATTERN) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def count(self, text: Column | str) -> Column:
        @arrow_udf("long")
        def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(map(len, encoded), pa.int64())
                for encoded in self._encode(batches)
            )

        return token_counts(make_valid_utf8(null_to_empty(text)))

    def ids(self, text: Column | str) -> Column:
        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode(batches):
                yield pa.array(
                    [np.array(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
                )

        return token_ids(make_valid_utf8(null_to_empty(text)))

    def id_bytes(self, text: Column | str) -> Column:
        """Return token ids packed as bytes using ``id_type``, the smallest dtype that fits them."""

        @arrow_udf("binary")
        def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode(batches):
                yield pa.array(
                    [ids.astype(self.id_type).tobytes() for ids in encoded], pa.binary()
                )

        return token_bytes(make_valid_utf8(null_to_empty(text)))

    def _encode(self, batches: Iterator[pa.Array]) -> Iterator[Iterator[np.ndarray]]:
        encode = partial(
            self.encoding(_PLAIN_PATTERN).encode_to_numpy, disallowed_special=()
        )
        end_token = np.array([self.end_of_text], np.uint32)
        for texts in batches:
            encoded = (map(encode, _split_into_chunks(text.as_py())) for text in texts)
            yield (np.concatenate([*chunks, end_token]) for chunks in encoded)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split text losslessly inside very long whitespace runs and before a run's last character."""
    starts = range(
        _MAX_WHITESPACE_RUN, len(text) - _MAX_WHITESPACE_RUN, _MAX_WHITESPACE_RUN
    )
    boundaries = (
        pos for pos in starts if text[pos : pos + _MAX_WHITESPACE_RUN].isspace()
    )
    for lower, upper in pairwise([0, *boundaries, len(text)]):
        offsets = (
            match.end()
            for match in _BEFORE_LAST_WHITESPACE.finditer(text, lower, upper)
        )
        yield from (
            text[start:end] for start, end in pairwise([lower, *offsets, upper])
        )
