"""Text tokenization with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from credit_signals.functions.columns import ColumnOrName
from credit_signals.llm.measures import compute_text_metric
from credit_signals.llm.text import null_to_empty

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE. Possessive quantifiers keep long runs off the backtracking stack.
_PRETOKENIZE_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_LONG_WHITESPACE_LENGTH = 10_000
_LONG_WHITESPACE_PATTERN = (
    rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{_LONG_WHITESPACE_LENGTH},}}+(?!\Z)"
)


class Tokenizer:
    """A BPE tokenizer, loaded on the driver from a file of Base64 tokens and ranks and broadcast to the executors.

    ``ranks_path`` defaults to ``DEFAULT_RANKS_FILE`` in the ``TOKENIZER_DIR`` directory. Texts are encoded without
    truncation, null is treated as an empty string, and special token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None) -> None:
        if ranks_path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a file of token ranks, or set TOKENIZER_DIR to the folder that holds it"
            )
        ranks_file = Path(
            ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = map(bytes.split, ranks_file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            str(ranks_file),
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.first_free_id = encoding.n_vocab
        self.encoding = spark.sparkContext.broadcast(encoding)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text column as arrays of token ids."""
        encoding = self.encoding

        @arrow_udf("array<int>")
        def encode_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_encode(encoding.value, utf8.as_py()) for utf8 in texts),
                pa.list_(pa.int32()),
            )

        return encode_tokens(null_to_empty(text).cast("binary"))


def token_lengths(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and token count, ``n_tokens``."""
    encoding = tokenizer.encoding
    lengths_df = compute_text_metric(
        docs,
        lambda utf8: len(_encode(encoding.value, utf8)),
        "n_tokens",
        id_col,
        text_col,
    )
    return lengths_df.withColumnRenamed("id", id_col)


def _encode(encoding: tiktoken.Encoding, utf8: bytes) -> list[int]:
    tokens = []
    for chunk in _split_at_long_whitespace(utf8.decode(errors="replace")):
        tokens += encoding.encode_ordinary(chunk)
    return tokens


def _split_at_long_whitespace(text: str) -> Iterator[str]:
    """Split before the last character of each very long whitespace run to avoid a regex stack overflow.

    The pre-tokenizer splits at the same position, so the resulting tokens are unchanged.
    """
    start = 0
    if len(text) > 10 * _LONG_WHITESPACE_LENGTH:
        for match in regex.finditer(_LONG_WHITESPACE_PATTERN, text):
            yield text[start : match.end() - 1]
            start = match.end() - 1
    yield text[start:]
