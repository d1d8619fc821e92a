"""Round-trip tests for PFOR block encoding and token files."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from afterbill.llm import pfor
from afterbill.llm.token_files import (
    read_ids,
    read_page_index,
    read_token_files,
    write_token_files,
)
from afterbill.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    collect_dicts,
    create_df,
    edge_case_documents,
    with_colliding_columns,
)


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
def test_pfor_round_trips_all_bit_widths_and_arbitrary_slices(percentile):
    rng = np.random.default_rng(percentile)
    values = np.concatenate(
        [rng.integers(0, 1 << bit_width, 300) for bit_width in range(33)]
    )
    values[rng.integers(0, len(values), 100)] = 2**32 - 1
    encoded = pfor.encode(values, percentile)
    assert np.array_equal(pfor.decode(encoded), values)
    for start, stop in [
        (0, 0),
        (255, 257),
        (256, 512),
        (9_000, 20_000),
        *rng.integers(0, len(values), (20, 2)),
    ]:
        assert np.array_equal(pfor.decode(encoded, start, stop), values[start:stop])


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257])
def test_pfor_round_trips_constant_arrays(count):
    assert pfor.decode(pfor.encode(np.full(count, 7))).tolist() == [7] * count


def test_high_minimum_and_rare_outliers_do_not_increase_bit_width():
    values = 1_000_000 + np.random.default_rng(0).integers(0, 16, 25_600)
    values[::64] += 2**20
    assert len(pfor.encode(values)) < 5 * len(values) / 8
    assert len(pfor.encode(values, percentile=100)) > 20 * len(values) / 8


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


def test_documents_round_trip_as_one_token_stream_ordered_by_id(
    spark, tmp_path, tokenizer_file
):
    rows = edge_case_documents()
    output_dir = str(tmp_path / "100% ids")
    write_token_files(
        with_colliding_columns(create_df(spark, rows)),
        output_dir,
        tokenizer_file,
        files=3,
    )
    output_rows = sorted(
        collect_dicts(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in output_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, _ in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id),
        None,
        None,
    ]
    assert [row["n_tokens"] for row in output_rows] == [len(ids) for _, ids in actual]
    assert [row["start"] for row in output_rows] == [
        0,
        *np.cumsum([row["n_tokens"] for row in output_rows])[:-1],
    ]

    token_stream = [token_id for _, ids in actual for token_id in ids]
    pages = read_page_index(spark, output_dir).collect()
    assert len({page.file for page in pages}) == 3
    for page in pages:
        assert (
            read_ids(f"{output_dir}/{page.file}", page.offset, 1, 3).tolist()
            == token_stream[page.start + 1 : page.start + 3]
        )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path, tokenizer_file):
    docs = spark.range(900, numPartitions=6).selectExpr(
        "7L AS doc_id", "'again' AS text"
    )
    write_token_files(docs, str(tmp_path), tokenizer_file, files=3)
    assert len(list(tmp_path.glob("*.pfor"))) == 3
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 1_800, 2))


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path, tokenizer_file):
    docs = create_df(spark, [(1, "a few words")])
    write_token_files(docs, str(tmp_path), tokenizer_file)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_file)
    # Truncate the file to simulate corruption.
    (file,) = tmp_path.glob("*.pfor")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(ValueError, match="damaged page"):
        read_ids(str(file), 0)
