"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyweir.functions.columns import ColumnOrName
from tallyweir.llm.batches import map_texts
from tallyweir.llm.merges import MergeTable
from tallyweir.llm.pretokens import (
    BYTE_ALPHABET,
    CHUNK_BYTES,
    PreTokenizer,
    read_tokenizer_file,
    token_string_to_bytes,
)


def find_single_token_strings(model: dict) -> pa.Array:
    """Return the byte strings that, as a pre-token, encode to exactly one token.

    Vocabulary membership is not sufficient, because lower-rank merges may split a string differently. Each entry that
    can end a word is therefore encoded on its own and kept only if it produces a single token.
    """
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = set(BYTE_ALPHABET)
    entries = [
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    ]
    candidates = pa.array(
        [
            token_string_to_bytes(entry)
            for entry in entries
            if entry and alphabet.issuperset(entry)
        ],
        pa.binary(),
    )
    return candidates.filter(
        pc.equal(pc.list_value_length(MergeTable(model).encode(candidates)), 1)
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: ColumnOrName = "text",
    count: str = "n_tokens",
) -> DataFrame:
    """Add each full text's token count, matching the ``tokenizers`` library without BOS or EOS tokens.

    Pre-tokens in :func:`find_single_token_strings` count as 1, and only the rest go through BPE merging. No per-text id
    arrays are built, and there is no shuffle. A special token's string counts as 1, and a null or empty text as 0. The
    output column, named by ``count``, is replaced if it exists. Empty input gives empty output.
    """
    return docs.withColumn(count, token_count(text, tokenizer_file))


def token_count(text: ColumnOrName, tokenizer_file: str) -> Column:
    """Return the :func:`count_tokens` count as a column expression, which can share a Python worker with other UDFs."""
    config = read_tokenizer_file(tokenizer_file)
    pre_tokenizer = PreTokenizer(config)
    merges = MergeTable(config["model"])
    single_token_strings = find_single_token_strings(config["model"])

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokens = pre_tokenizer.split(texts)
        needs_merging = ~pc.is_in(pre_tokens.words, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        tokens_per_word = np.ones(len(pre_tokens.words), np.int64)
        tokens_per_word[needs_merging] = pc.list_value_length(
            merges.encode(pre_tokens.words.filter(needs_merging))
        )
        return pa.array(pre_tokens.count_per_text(tokens_per_word))

    return map_texts(text, count_batch, "bigint", CHUNK_BYTES)
