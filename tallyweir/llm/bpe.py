"""Encode texts and decode token ids with a byte-level BPE tokenizer, matching the ``tokenizers`` library's output."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    get,
    lit,
    make_valid_utf8,
    split,
    transform,
    unhex,
)

from tallyweir.functions.columns import ColumnOrName
from tallyweir.llm.batches import map_texts
from tallyweir.llm.merges import MergeTable
from tallyweir.llm.pretokens import (
    CHUNK_BYTES,
    PreTokenizer,
    read_tokenizer_file,
    token_string_to_bytes,
)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text: ColumnOrName = "text",
    ids: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without BOS/EOS tokens, truncation or padding.

    Each task indexes the symbol pairs of its distinct pre-tokens and applies the merges to all of them in rank order.
    There is no shuffle, and only the driver reads ``tokenizer_file``. Special-token strings are encoded as those
    tokens. Null or empty text gives no ids. An existing ``ids`` column is overwritten. Empty input gives empty output.
    """
    config = read_tokenizer_file(tokenizer_file)
    pre_tokenizer = PreTokenizer(config)
    merges = MergeTable(config["model"])

    def encode_chunk(texts: pa.Array) -> pa.Array:
        pre_tokens = pre_tokenizer.split(texts)
        return pre_tokens.ids_per_text(merges.encode(pre_tokens.words))

    return docs.withColumn(
        ids, map_texts(text, encode_chunk, "array<int>", CHUNK_BYTES)
    )


def decode(
    df: DataFrame,
    tokenizer_file: str,
    ids: ColumnOrName = "token_ids",
    text: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from token ids, including special tokens. The lookup runs in the JVM.

    A byte-level decoder restores the original bytes and replaces invalid UTF-8 with U+FFFD. Without a decoder, tokens
    are joined with spaces. Out-of-vocabulary ids are skipped, and a null array decodes to null.
    An existing ``text`` column is overwritten. Empty input gives empty output.
    """
    config = read_tokenizer_file(tokenizer_file)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    special_tokens = {token["id"]: token["content"] for token in config["added_tokens"]}
    if config["decoder"] is None:
        return df.withColumn(
            text, _join_vocab_entries(ids, id_to_token | special_tokens, " ")
        )
    if config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"The decoder {config['decoder']['type']} is not supported.")
    id_to_hex = {
        token_id: token_string_to_bytes(token).hex()
        for token_id, token in id_to_token.items()
        if token_id not in special_tokens
    }
    id_to_hex |= {
        token_id: token.encode().hex() for token_id, token in special_tokens.items()
    }
    return df.withColumn(
        text,
        make_valid_utf8(unhex(_join_vocab_entries(ids, id_to_hex, "")).cast("string")),
    )


def _join_vocab_entries(
    ids: ColumnOrName, vocab: dict[int, str], separator: str
) -> Column:
    """Look up and join the entries for ``ids``. Spark constant-folds the vocabulary from one literal into an array."""
    vocab_array = split(
        lit("\0".join(vocab.get(token_id, "") for token_id in range(max(vocab) + 1))),
        "\0",
    )
    tokens = transform(ids, lambda token_id: get(vocab_array, token_id))
    has_unused_ids = len(vocab) <= max(vocab)
    return array_join(array_remove(tokens, "") if has_unused_ids else tokens, separator)
