"""A blocked Bloom filter stored as a table, so its size is not limited by one machine's memory.

Each key sets eight bits in one 256-bit block, and each block is one row. The filter is built with an
aggregation and probed with a join, both on the block index. At 16 keys per block, it uses about
2.5 bytes per key and has a false positive rate of about 1 in 700.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16

_WORD_COLUMNS = [f"word_{i}" for i in range(4)]


def _block_index(key_cols: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_blocks))


def _bit_masks(key_cols: Sequence[str]) -> dict[str, Column]:
    """Return the key's two-bit mask for each word in a block."""
    hash_expr = f"xxhash64('bits', {', '.join(key_cols)})"

    def bit_expr(index: int) -> str:
        return f"shiftleft(1L, CAST(shiftright({hash_expr}, {6 * index}) & 63 AS INT))"

    return {
        word: F.expr(f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_filter(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a Bloom filter sized by the approximate distinct key count. Keys containing a null are skipped."""
    keys_df = df.select(*key_cols).dropna()
    n_keys = keys_df.agg(F.approx_count_distinct(F.xxhash64(*key_cols), 0.02)).first()[
        0
    ]
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    word_aggs = [
        F.bit_or(mask).alias(word) for word, mask in _bit_masks(key_cols).items()
    ]
    blocks_df = keys_df.groupBy(_block_index(key_cols, n_blocks).alias("block")).agg(
        *word_aggs
    )
    return blocks_df.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def probe_filter(
    df: DataFrame, key_cols: Sequence[str], filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column that is true for every key in the filter, with occasional false positives.

    Key column types must match those used to build the filter. Keys containing a null yield false.
    """
    first_row = filter_df.select("n_blocks").first()
    key_not_null = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key_cols))
    indexed_df = df.withColumn(
        "block",
        F.when(
            key_not_null, _block_index(key_cols, first_row.n_blocks if first_row else 1)
        ),
    )
    all_bits_set = F.lit(True)
    for word, mask in _bit_masks(key_cols).items():
        all_bits_set &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    return indexed_df.join(filter_df, "block", "left").select(
        *df.columns, all_bits_set.alias(output_col)
    )
