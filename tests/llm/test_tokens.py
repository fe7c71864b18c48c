import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from curbline.llm.kernels.tokens import ChunkedEncoder
from curbline.llm.queries import (
    FILE_TOKENIZER,
    PACKING_TOKENIZER,
    token_file_manifest,
    resolve_tokenizer_path,
)
from curbline.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from tests.llm.corpus import (
    checksum,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_table_rows

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301'sAΣİé7.,<да中😀",
    "'ll",
    "<|endoftext|>",
    "word",
]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return ChunkedEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def encode_with_reference_tokenizer(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_with_chunked_tokenizer(chunked_encoder, texts):
    ids, offsets = chunked_encoder.encode(pa.array(texts, pa.string()))
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    assert encode_with_chunked_tokenizer(encoder(name), texts) == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr("curbline.llm.kernels.tokens._REMEMBERED_IDS", 100)
    for text in (prose(seed, 200) for seed in range(3)):
        assert encode_with_chunked_tokenizer(encoder(FILE_TOKENIZER), [text]) == [
            encode_with_reference_tokenizer(FILE_TOKENIZER, text)
        ]


def test_skips_chunking_for_boundary_sensitive_tokenizer():
    config = json.loads(library_tokenizer(FILE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    text = "First line\nsecond line"
    assert encode_with_chunked_tokenizer(ChunkedEncoder(config), [text]) == [
        Tokenizer.from_str(config).encode(text).ids
    ]


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows() + [(i, prose(i, 20), "a") for i in range(10, 100)]
    write_token_files(
        with_clashing_columns(documents(session, rows)),
        output_dir,
        resolve_tokenizer_path(FILE_TOKENIZER),
        0,
    )

    files = sorted(Path(output_dir).glob("*.orc"))
    written = [
        (row["doc_id"], tuple(row["ids"]))
        for path in files
        for row in orc.read_table(path).to_pylist()
    ]
    assert len(files) > 3
    assert Counter(written) == Counter(
        (i, (*encode_with_reference_tokenizer(FILE_TOKENIZER, text), 0))
        for i, text, _ in rows
    )
    assert [i for i, _ in written] == sorted(
        (i for i, _, _ in rows), key=lambda i: (i is None, i or 0)
    )
    starts = np.cumsum([0, *(len(ids) for _, ids in written)]).tolist()
    expected = [
        (i, start, len(ids), checksum(ids)) for (i, ids), start in zip(written, starts)
    ]
    assert_rows_equal(build_token_manifest(session, output_dir), expected)


def test_orc_indexes_and_bloom_filters_prune_row_groups(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "concat('text ', sha1(string(id))) AS text"
    )
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(FILE_TOKENIZER),
        0,
        stripe_bytes=1 << 16,
        index_rows=1000,
    )
    assert (
        max(orc.ORCFile(path).nstripes for path in Path(output_dir).glob("*.orc")) > 1
    )

    def count_matched_and_scanned_rows(doc_id):
        df = read_token_files(spark, output_dir, [doc_id])
        matched_rows = df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    assert (
        count_matched_and_scanned_rows(20_500) <= (1, 1024)
        and count_matched_and_scanned_rows(20_500)[0] == 1
    )
    # An odd-numbered id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(20_501) == (0, 0)


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(FILE_TOKENIZER),
        0,
    )
    write_token_files(*args)
    assert build_token_manifest(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*args)


def test_token_file_manifest_matches_reference_tokenizer(spark, supplied):
    expected, start = [], 0
    for doc in sorted(
        read_table_rows(supplied, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode_with_reference_tokenizer(FILE_TOKENIZER, doc["text"]), 0]
        expected.append((doc["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert_rows_equal(token_file_manifest(spark, supplied), expected)
