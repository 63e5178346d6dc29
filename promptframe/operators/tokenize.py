"""Tokenization and detokenization with an existing tokenizer library, in Arrow batches.

The tokenizer file is loaded once per Python worker and reused by every batch.  Texts go
through the library's batch encoder in slices, since an encoding is many times larger than
its text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.batches import slices

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

#: Text that a worker encodes at once.
SLICE_BYTES = 500_000


def default_tokenizer_path() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", "."), DEFAULT_TOKENIZER_FILE)


@lru_cache(maxsize=4)
def _load(path: str):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(path)
    tok.encode_special_tokens = True
    return tok


def token_ids(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Token ids of each text (null stays null), as ``array<int>``."""
    path = tokenizer_path or default_tokenizer_path()

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tok = _load(path)
        for texts in batches:
            for some in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES):
                encoded = iter(tok.encode_batch_fast(some["text"].drop_null().to_pylist(), add_special_tokens=False))
                yield pa.array([next(encoded).ids if present.as_py() else None for present in some["text"].is_valid()], pa.list_(pa.int32()))

    return encode(F.col(text) if isinstance(text, str) else text)


def detokenized(ids: Column | str, tokenizer_path: str | None = None, skip_special: bool = True) -> Column:
    """Text of each token id array (null stays null)."""
    path = tokenizer_path or default_tokenizer_path()

    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _load(path)
        for arrays in batches:
            values = [None if a is None else [int(x) for x in a] for a in arrays.tolist()]
            present = [a for a in values if a is not None]
            decoded = iter(tok.decode_batch(present, skip_special_tokens=skip_special)) if present else iter(())
            yield pd.Series([None if a is None else next(decoded) for a in values], dtype=object)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def tokenize(df: DataFrame, text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``."""
    out = df.withColumn("token_ids", token_ids(text, tokenizer_path))
    return out.withColumn("n_tokens", F.size("token_ids"))


def detokenize(df: DataFrame, ids: str = "token_ids", tokenizer_path: str | None = None, skip_special: bool = True) -> DataFrame:
    """Add ``decoded`` text from stored token ids."""
    return df.withColumn("decoded", detokenized(ids, tokenizer_path, skip_special))
