"""Byte-level BPE with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from matinee.llm.packed import as_binary, get_id_width, unpack
from matinee.llm.texts import chunk_slices, sanitize_text
from matinee.operators.arrays import run_offsets

# The pre-tokenisation pattern used to build the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN matches never cross from non-whitespace to whitespace or from a letter to
# punctuation, and never depend on preceding text. Splitting there leaves the tokens unchanged.
_SAFE_BOUNDARY = r"(?<=\P{White_Space})\p{White_Space}|(?<=[A-Za-z一-龥])\p{P}"

# Matches long whitespace runs, which overflow the stack of tiktoken's regex engine.
_LONG_WHITESPACE = r"(?<!\p{White_Space})(\p{White_Space}{1024,})(?!\P{White_Space})"


def _split_segments(text: str, segment_chars: int) -> Iterator[tuple[str, bool]]:
    """Split a long text at safe boundaries, yielding ``(segment, is_whitespace_run)`` pairs."""
    if len(text) <= segment_chars:
        yield text, False
        return
    for i, part in enumerate(regex.split(_LONG_WHITESPACE, text)):
        start = 0
        while boundary := regex.search(_SAFE_BOUNDARY, part, pos=start + segment_chars):
            yield part[start : boundary.start()], False
            start = boundary.start()
        yield part[start:], i % 2 == 1


@dataclass(frozen=True)
class ByteCodec:
    """A byte-level BPE codec. Its ranks are serialised with tasks, so executors need no file."""

    ranks: dict[bytes, int]
    segment_chars: int = 2**16

    @classmethod
    def from_file(cls, path: str) -> ByteCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def n_ids(self) -> int:
        """The highest rank plus one, which is the first id beyond the vocabulary."""
        return max(self.ranks.values()) + 1

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encode(
        self, text: Column | str, end_id: int | None = None, id_bytes: int = 4
    ) -> Column:
        """Encode text as packed token ids, appending ``end_id`` if it is given.

        No special tokens are recognised, and null text produces no tokens. Text longer than
        ``segment_chars`` characters is encoded in segments, which does not affect the result.
        """
        if id_bytes < get_id_width(self.n_ids):
            raise ValueError(f"{self.n_ids} ids do not fit into {id_bytes} bytes")
        dtype = f"<u{id_bytes}"
        suffix = np.array([] if end_id is None else [end_id], dtype).tobytes()

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encodings = {
                False: self._encoding(SPLIT_PATTERN),
                True: self._encoding(r"\s+"),
            }

            def encode_document(document: str) -> bytes:
                parts = (
                    np.array(
                        encodings[is_whitespace_run].encode_ordinary(segment), dtype
                    ).tobytes()
                    for segment, is_whitespace_run in _split_segments(
                        document, self.segment_chars
                    )
                )
                return b"".join([*parts, suffix])

            for texts in batches:
                for rows in chunk_slices(texts):
                    yield pa.array(
                        map(encode_document, texts[rows].to_pylist()), pa.binary()
                    )

        # Marked nondeterministic only to stop Spark from encoding a text twice in one plan.
        return arrow_udf(encode_texts, "binary").asNondeterministic()(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str, id_bytes: int = 4) -> Column:
        """Decode packed token ids to raw bytes. Null decodes to empty bytes.

        Returns bytes because a token sequence may start or end inside a multi-byte character.
        An out-of-vocabulary id raises an error.
        """

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self._encoding(SPLIT_PATTERN)
            sizes = np.zeros(self.n_ids, np.int64)
            sizes[list(self.ranks.values())] = list(map(len, self.ranks))
            for batch in batches:
                for rows in chunk_slices(batch):
                    tokens, counts = unpack(batch[rows], id_bytes)
                    raw = np.frombuffer(
                        encoding.decode_bytes(tokens.tolist()), np.uint8
                    )
                    yield as_binary(
                        raw, np.diff(run_offsets(sizes[tokens])[run_offsets(counts)])
                    )

        return arrow_udf(decode_ids, "binary")(coalesce(ids, lit(b"")))
