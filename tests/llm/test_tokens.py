"""Test byte-pair encoding against the tokenizers library, and verify that token files round-trip."""

import hashlib
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, col, concat, lit
from tokenizers import Tokenizer

from cardmill.llm.bpe import BpeCodec, encode_and_decode
from cardmill.llm.pieces import read_tokenizer
from cardmill.llm.prefix_bpe import PrefixBpe
from cardmill.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    pack_token_files,
)
from cardmill.llm.rans import (
    BLOCK_TOKENS,
    CorruptBlockError,
    FrequencyTable,
    decode_blocks,
    encode_blocks,
)
from cardmill.llm.token_files import read_frames, read_token_files, write_token_files
from cardmill.session import temporary_settings
from tests.llm.corpus import Rows, to_dataframe, edge_case_rows, read_rows
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\t\r.,'sA7éßΣİ漢́ \u0085 　\x1f\0\U0001f600\U0001e4d0",
    *[
        "  ",
        "\n\n",
        " ",
        " ",
        "the",
        "'ll",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "aaaaaaa",
        "!!!!!",
        "한",
        "क",
    ],
]


def tokenizer_edge_case_rows() -> Rows:
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(6000)]
    return [*enumerate([*texts, "ab" * 20_000, "-" * 5001]), *edge_case_rows()]


def apply_bpe_merges(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_prefix_bpe_matches_rank_ordered_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if "$" not in left and left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    bpe = PrefixBpe.of(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, "$"
    )
    for word in ("".join(rng.choices("aab", k=rng.randint(1, 25))) for _ in range(100)):
        expected = apply_bpe_merges([*word[:-1], word[-1] + "$"], merges)
        assert [tokens[token_id] for token_id in bpe.encode(word, {})] == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    reference = Tokenizer.from_str(read_tokenizer(name))
    rows = tokenizer_edge_case_rows()
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(ids),
                "ids": ids,
                "decoded": reference.decode(ids, False),
            }
        )
    assert_same_rows(
        encode_and_decode(to_dataframe(spark, rows), read_tokenizer(name)), expected
    )


def test_encoding_and_decoding_as_separate_steps(spark):
    codec = BpeCodec(spark, read_tokenizer(BYTE_TOKENIZER))
    docs = to_dataframe(spark, [(1, "Héllo,  world\n"), (2, None)])
    ids = concat(codec.encode(col("text")), array(lit(-1), lit(None), lit(10**6)))
    assert dict(docs.select("doc_id", codec.decode(ids)).collect()) == {
        1: "Héllo,  world\n",
        2: "",
    }
    assert docs.select(codec.decode(lit(None).cast("array<int>"))).first()[0] == ""
    assert to_dataframe(spark, []).select(codec.round_trip(col("text"))).collect() == []


def test_encoding_query_matches_reference_on_sample(spark, sample):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    encoded = {
        n: reference.encode(text, add_special_tokens=False).ids
        for n, text in read_rows(sample.folder)
    }
    expected = {
        (
            n,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(reference.decode(ids, False)),
        )
        for n, ids in encoded.items()
    }
    assert set(map(tuple, bpe_round_trip(spark, sample.folder).collect())) == expected


@pytest.mark.parametrize("count", [1, 9, BLOCK_TOKENS, 5 * BLOCK_TOKENS + 3])
@pytest.mark.parametrize("n_symbols", [1, 2, 200_000])
def test_blocks_round_trip_and_decode_independently(count, n_symbols):
    ids = (np.random.default_rng(count).zipf(1.2, count) % n_symbols).astype(np.uint32)
    table = FrequencyTable.count(ids)
    blocks = encode_blocks(ids, table)
    assert np.array_equal(decode_blocks(blocks, table), ids)
    assert np.array_equal(
        decode_blocks(blocks[-1:], table), ids[(len(blocks) - 1) * BLOCK_TOKENS :]
    )


def test_rans_approaches_entropy_bound_and_detects_corruption():
    ids = (np.random.default_rng(0).zipf(1.3, 40 * BLOCK_TOKENS) % 5000).astype(
        np.uint32
    )
    table = FrequencyTable.count(ids)
    counts = np.unique(ids, return_counts=True)[1]
    blocks = encode_blocks(ids, table)
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        sum(len(block.words + block.checkpoint) for block in blocks)
        < 1.02 * entropy_bytes
    )
    # Deliberately corrupt one block.
    corrupt_block = blocks[3]._replace(
        words=blocks[3].words[:100] + b"oops" + blocks[3].words[104:]
    )
    with pytest.raises(CorruptBlockError, match="Block 1 "):
        decode_blocks([blocks[2], corrupt_block], table)


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    rows = tokenizer_edge_case_rows()
    folder = str(tmp_path / "ids")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            to_dataframe(spark, rows), folder, tokenizer_json, frame_tokens=3000
        )
    actual = read_token_files(spark, folder).toPandas().sort_values("start")
    reference = Tokenizer.from_str(tokenizer_json)
    encoded = [
        (n, reference.encode(text or "", add_special_tokens=False).ids + [0])
        for n, text in rows
    ]
    expected = [
        {"doc_id": n, "n_tokens": len(ids), "ids": np.array(ids, "<u4").tobytes()}
        for n, ids in encoded
    ]
    assert_same_rows(read_token_files(spark, folder), expected, ignore=["start"])
    assert list(actual["start"]) == [0, *accumulate(actual["n_tokens"])][:-1]
    assert (
        actual["doc_id"][:2].isna().all()
        and actual["doc_id"][2:].is_monotonic_increasing
    )
    assert read_frames(spark, folder).where("part > 0 and offset > 0").count() > 0
    assert sorted(
        row.doc_id for row in read_token_files(spark, folder, range(10, 13)).collect()
    ) == [10, 11, 12]


def test_token_files_handle_empty_input(spark, tmp_path):
    write_token_files(
        to_dataframe(spark, []), str(tmp_path / "ids"), read_tokenizer(BYTE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_token_file_query_matches_reference_on_sample(spark, sample):
    reference = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(read_rows(sample.folder)):
        ids = np.array(
            reference.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(pack_token_files(spark, sample.folder), expected)
