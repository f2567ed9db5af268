"""Logarithmic-time searches: binary search in a sorted array column and backward search in a NumPy array."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

_BITS_PER_STEP = 3


def count_at_most(
    df: DataFrame, array_col: str, value: Column, max_length: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of elements <= ``value`` in the sorted ``array_col`` (0 for a null array).

    The binary search is unrolled for arrays of up to ``max_length`` elements. Unlike a higher-order function, it stays
    in whole-stage codegen, which reads a broadcast array in place instead of copying it into every row.
    """
    df = df.withColumns({output_col: lit(0), "_sought": value})
    for remaining_bits in range(max_length.bit_length(), 0, -_BITS_PER_STEP):
        search_sql = _build_binary_search_sql(
            array_col,
            output_col,
            0,
            range(remaining_bits - 1, max(remaining_bits - _BITS_PER_STEP, 0) - 1, -1),
        )
        # The one-element explode is an optimizer barrier: it stops later filters from inlining each step into the next.
        df = df.selectExpr(
            f"* EXCEPT ({output_col})", f"explode(array({search_sql})) AS {output_col}"
        )
    return df.drop("_sought")


def nearest_at_least(
    values: np.ndarray, indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each of ``indices``, return the nearest preceding index whose value is at least its threshold, or -1.

    The vectorized search skips aligned blocks whose maximum is too low, in increasing and then decreasing block size.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.maximum(levels[-1][0:-1:2], levels[-1][1::2]))
    end = indices.copy()
    for level, block_max in enumerate(levels):
        end -= (
            (end & (2 << level) - 1 == 1 << level)
            & (block_max[(end >> level) - 1] < thresholds)
        ) << level
    for level, block_max in reversed(list(enumerate(levels))):
        end -= (
            (end > 0)
            & (end & (1 << level) - 1 == 0)
            & (block_max[(end >> level) - 1] < thresholds)
        ) << level
    return end - 1


def _build_binary_search_sql(
    array_col: str, count_col: str, offset: int, bit_positions: range
) -> str:
    if not bit_positions:
        return f"{count_col} + {offset}"
    mid = offset + (1 << bit_positions[0])
    upper_sql = _build_binary_search_sql(array_col, count_col, mid, bit_positions[1:])
    lower_sql = _build_binary_search_sql(
        array_col, count_col, offset, bit_positions[1:]
    )
    return f"if(get({array_col}, {count_col} + {mid - 1}) <= _sought, {upper_sql}, {lower_sql})"
