"""Tests for encoding, decoding, token counts and token files, with the ``tokenizers`` library as the reference."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tallyweir.llm import bpe, pretokens
from tallyweir.llm.merges import MergeTable
from tallyweir.llm.pretokens import BYTE_ALPHABET, PreTokenizer, read_tokenizer_file
from tallyweir.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyweir.llm.tables import tokenizer_path
from tallyweir.llm.token_counts import count_tokens, find_single_token_strings
from tallyweir.llm.token_files import StorageLayout, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

BOTH_TOKENIZERS = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
# Synthetic fragments whose combinations cover the edge cases of pre-tokenizer splitting.
FRAGMENTS = [
    *"a a e s T é É ß ÿ × ÷ İ Σ ł 中 1 ½ ' 's 'll . , ! < | > </w> the".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *"    \n\n\t\r\v\x00\x1c\x7f\x85\xa0",
    *map(chr, [0x301, 0x338, 0x1100, 0x1161, 0x2003, 0x200B, 0x3000, 0x1F600]),
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def file_order(row: tuple) -> tuple:
    return (
        row[0] is None,
        row[0] or 0,
        int.from_bytes(xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True),
    )


def tiny_model(*merges: str) -> dict:
    tokens = [*BYTE_ALPHABET, *(merge.replace(" ", "") for merge in merges)]
    return {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }


@BOTH_TOKENIZERS
@pytest.mark.parametrize("changes", [{}, {"normalizer": {"type": "NFKC"}}])
def test_token_ids_match_reference_on_edge_case_texts(name, changes):
    config = read_tokenizer_file(tokenizer_path(name)) | changes
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    texts += [
        f"a{chr(codepoint)}, {chr(codepoint)}b {chr(codepoint)}  c"
        for codepoint in range(0x900)
    ]
    split = PreTokenizer(config).split(pa.array(texts))
    tokenizer = Tokenizer.from_str(json.dumps(config))
    actual = split.ids_per_text(
        MergeTable(config["model"]).encode(split.words)
    ).to_pylist()
    assert not [
        text
        for text, ids in zip(texts, actual)
        if ids != reference_token_ids(tokenizer, text)
    ]


@BOTH_TOKENIZERS
@pytest.mark.parametrize("items_at_once", [1, 7, 500])
def test_ids_and_counts_are_independent_of_batch_size(monkeypatch, name, items_at_once):
    monkeypatch.setattr(pretokens, "_ITEMS_AT_ONCE", items_at_once)
    config = read_tokenizer_file(tokenizer_path(name))
    rng = random.Random(1)
    pre_tokenizer = PreTokenizer(config)
    merges = MergeTable(config["model"])
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 9, 300])))
        for _ in range(200)
    ]
    for texts in ["", *random_texts, ""], ["", ""], [" "]:
        split = pre_tokenizer.split(pa.array(texts))
        expected = [reference_token_ids(tokenizer, text) for text in texts]
        ids = merges.encode(split.words)
        assert split.ids_per_text(ids).to_pylist() == expected
        assert split.count_per_text(ids.value_lengths().to_numpy()).tolist() == list(
            map(len, expected)
        )


def test_repeated_symbols_merge_left_to_right():
    actual = MergeTable(tiny_model("a a", "aa aa")).encode(
        pa.array([b"a", b"aaa", b"aaaaaaa"])
    )
    assert actual.to_pylist() == [[97], [256, 97], [257, 256, 97]]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(tiny_model("ab c", "a b"))


def test_single_token_strings_exclude_unreachable_vocab_entries():
    single_tokens = find_single_token_strings(
        tiny_model("b c", "a b", "ab c")
    ).to_pylist()
    assert (
        b"ab" in single_tokens
        and b"bc" in single_tokens
        and b"abc" not in single_tokens
    )


@BOTH_TOKENIZERS
def test_encodes_decodes_and_counts_edge_case_rows(odd_docs, no_docs, name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    result_df = count_tokens(bpe.decode(bpe.encode(odd_docs, path), path), path)
    actual = result_df.collect()
    assert result_df.columns == odd_docs.columns and len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        ids = reference_token_ids(tokenizer, row.text)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            tokenizer.decode(ids, False),
        )
    assert count_tokens(bpe.encode(no_docs, path), path).collect() == []


@BOTH_TOKENIZERS
def test_decode_matches_reference_on_random_ids(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    id_lists = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(i % 9)]
        for i in range(300)
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(zip([*id_lists, None]), "token_ids array<int>"),
        tokenizer_path(name),
    )
    for ids, text in decoded_df.collect():
        assert text == (None if ids is None else tokenizer.decode(ids, False))


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 31])
def test_storage_layout_round_trips_ids(planes, id_bits):
    layout = StorageLayout(id_bits, planes)
    ids = np.random.default_rng(0).integers(2**id_bits, size=37, dtype=np.int32)
    assert (
        layout.restore(
            [plane.tobytes() for plane in layout.transpose(ids)], 37
        ).tolist()
        == ids.tolist()
    )


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_round_trip_edge_case_rows_in_order(
    spark, configure, odd_docs, tmp_path, planes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = str(tmp_path / "token files")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    write_token_files(
        odd_docs,
        path,
        tokenizer_file,
        end_id=70_000,
        planes=planes,
        chunk_ids=100,
        file_ids=50,
    )

    expected, start, tokenizer = [], 0, Tokenizer.from_file(tokenizer_file)
    for key, text, *_ in sorted(EDGE_CASE_ROWS, key=file_order):
        ids = [*reference_token_ids(tokenizer, text), 70_000]
        expected.append((key, start, len(ids), ids))
        start += len(ids)
    assert (
        sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
        == expected
    )
    range_rows = read_token_files(
        spark, path, expected[4][1] + 1, expected[7][1], as_bytes=True
    ).collect()
    assert {
        row.start: np.frombuffer(row.token_ids, "<u4").tolist() for row in range_rows
    } == {start: ids for _, start, _, ids in expected[5:7]}


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs = documents(spark, [(1, prose(1, 500))])
    write_token_files(docs, path, tokenizer_path(BYTE_TOKENIZER), end_id=2)
    (data_file,) = Path(path, "planes").iterdir()
    data_file.with_name("left-by-a-lost-executor.zst").write_bytes(b"half a chunk")
    assert read_token_files(spark, path).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, tokenizer_path(BYTE_TOKENIZER), end_id=2)

    content = bytearray(data_file.read_bytes())
    content[200] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(Exception, match="ZstdError"):
        read_token_files(spark, path).collect()


def test_empty_input_writes_empty_dataset(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path / "tokens"), tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
