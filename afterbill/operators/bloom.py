"""A split block Bloom filter stored as a DataFrame, so it can exceed the memory of a single machine.

Each key hashes to one block (a row of eight 64-bit words) and sets one bit in each word. At 32 keys
per block, the filter uses about 2.3 bytes per key and has a false positive rate of about 0.1%.
"""

from pyspark.sql import DataFrame

from afterbill.functions.expressions import named_exprs

_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def _block_index(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {num_blocks}L)"


def _bit_mask(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word_index}) & 63))"


def _with_hashes(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*", f"{_block_index(key, num_blocks)} AS block", f"xxhash64(1, {key}) AS _bits"
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from a column's non-null values. ``df`` is scanned twice, first to size the filter."""
    keys_df = df.select(key).dropna()
    num_blocks = (
        keys_df.selectExpr(f"approx_count_distinct({key})").first()[0]
        // _KEYS_PER_BLOCK
        + 1
    )
    word_aggs = named_exprs(
        **{word: f"bit_or({_bit_mask(i)})" for i, word in enumerate(_WORD_COLUMNS)}
    )
    return (
        _with_hashes(keys_df, key, num_blocks)
        .groupBy("block")
        .agg(*word_aggs)
        .selectExpr("*", f"{num_blocks}L AS blocks")
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column for membership in the filter, with rare false positives and no false negatives."""
    size_row = bloom_filter.select("blocks").first()
    all_bits_set = " AND ".join(
        f"{word} & {_bit_mask(i)} != 0" for i, word in enumerate(_WORD_COLUMNS)
    )
    probed = _with_hashes(df, key, size_row.blocks if size_row else 1).join(
        bloom_filter, "block", "left"
    )
    return probed.selectExpr(
        *df.columns, f"({key} IS NOT NULL AND {all_bits_set}) IS TRUE AS {output_col}"
    )
