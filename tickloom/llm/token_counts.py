"""Exact token counting, with a fast path for pre-tokens that encode to a single token."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers.decoders import ByteLevel

from tickloom.llm.tasks import make_text_udf
from tickloom.llm.tokenizer import BATCH_BYTES, Encoder
from tickloom.schemas import LONG


def count_tokens(docs: DataFrame, encoder: Encoder, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for texts with more than ``limit`` tokens.

    No BOS or EOS token is added to the count, and a special token's string in a text counts as one token. A null or
    empty text has zero bytes and zero tokens. No shuffle is required.

    Texts are never truncated, duplicate rows get identical results, and empty input produces empty output. Result
    columns overwrite input columns of the same name.
    """
    counter = TokenCounter(encoder, find_single_token_strings(encoder))
    n_tokens = make_text_udf(docs.sparkSession, counter.count, LONG, BATCH_BYTES)(
        "text"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


def find_single_token_strings(encoder: Encoder) -> pa.BinaryArray:
    """Return the vocabulary strings verified to encode to exactly one token as a standalone pre-token.

    Vocabulary membership is not enough: an entry may occur only inside words or be unreachable by the BPE merges. Every
    entry is therefore decoded and run through the merges once, before any text is read.
    """
    word_suffix = getattr(encoder.library.model, "end_of_word_suffix", None) or ""
    decode = ByteLevel().decode
    vocab_strings = [
        decode([entry.removesuffix(word_suffix)])
        for entry in sorted(encoder.library.get_vocab())
    ]
    candidates = encoder.pre_tokenize(vocab_strings)[0].unique()
    return candidates.filter(pc.equal(encoder.merge(candidates).value_lengths(), 1))


@dataclass(frozen=True)
class TokenCounter:
    """Token counter that skips BPE merging for the known single-token strings in ``proven``."""

    encoder: Encoder
    proven: pa.BinaryArray

    def count(self, texts: Sequence[str]) -> np.ndarray:
        pre_tokens, offsets = self.encoder.pre_tokenize(texts)
        needs_merge = pc.invert(pc.is_in(pre_tokens, self.proven))
        counts = np.ones(len(pre_tokens), np.int32)
        merged = self.encoder.merge(pre_tokens.filter(needs_merge))
        counts[needs_merge.to_numpy(zero_copy_only=False)] = (
            merged.value_lengths().to_numpy()
        )
        return np.diff(
            np.cumulative_sum(counts, dtype=np.int64, include_initial=True)[offsets]
        )
