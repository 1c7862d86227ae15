"""For every row, the columns of highest value in a product of two sparse tables.

Recommendations and related articles are such products: what a row has (products
bought, weighted words) times what each of these keys says about the columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weights of a table that are worth a block of their own, up to BLOCKS blocks.
BLOCK = 16_384
#: Each table is copied once for every block of the other, so their number stays the same while a block fits a task.
BLOCKS = 8
LARGEST_BLOCK = 16_000_000
#: Columns whose scores are summed at once, so that they stay in the processor's cache.
COLUMNS_AT_ONCE = 1_024
#: Columns this close to the last one needed are returned too, so that the caller can round before it ranks.
MARGIN = 1e-6


def _lists(table: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Where the list of each row begins and ends, and all keys and weights in one array each."""
    ends = np.append(0, np.cumsum(pc.list_value_length(table["keys"]).to_numpy()))
    keys, weights = (pc.list_flatten(table[c]).combine_chunks() for c in ("keys", "weights"))
    return ends, keys, weights.to_numpy(zero_copy_only=False)


def _best_of_block(rows: pa.Table, columns: pa.Table, k: int) -> pa.Table:
    """``(id, match, score)`` of one block of rows and one of columns."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(rows) and len(columns):
        column_ends, column_keys, column_weights = _lists(columns)
        encoded = column_keys.dictionary_encode()
        codes, n_keys = encoded.indices.to_numpy(), len(encoded.dictionary)
        ends, keys, weights = _lists(rows)
        keys = pc.fill_null(pc.index_in(keys, encoded.dictionary), n_keys).to_numpy()
        for low in range(0, len(columns), COLUMNS_AT_ONCE):
            bounds = column_ends[low:low + COLUMNS_AT_ONCE + 1]
            part, n = slice(bounds[0], bounds[-1]), len(bounds) - 1
            order = np.argsort(codes[part], kind="stable")
            match, weight = np.repeat(np.arange(n), np.diff(bounds))[order], column_weights[part][order]
            # a key that no column has ends where it starts
            start = np.append(0, np.cumsum(np.bincount(codes[part], minlength=n_keys + 1)))
            for i in range(len(rows)):
                held = keys[ends[i]:ends[i + 1]]
                first, count = start[held], start[held + 1] - start[held]
                at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                score = np.bincount(match[at], np.repeat(weights[ends[i]:ends[i + 1]], count) * weight[at], n)
                least = np.partition(score, -k)[-k] - MARGIN if n > k else 0
                best = np.flatnonzero((score > 0) & (score >= least))
                found.append((np.full(len(best), i), best + low, score[best]))
    row, best, score = map(np.concatenate, zip(*found))
    order = np.lexsort((-score, row))
    row, best, score = row[order], best[order], score[order]
    last = np.searchsorted(row, row) + k - 1
    known = np.minimum(last, len(row) - 1)
    kept = (row[known] != row) | (last > known) | (score >= score[known] - MARGIN)
    names = [pa.array([], pa.string())] * 2 if not len(row) else [rows["id"].take(row[kept]), columns["id"].take(best[kept])]
    return pa.table([*names, score[kept]], ["id", "match", "score"])


def best_matches(rows: DataFrame, columns: DataFrame, n_rows: Column, n_columns: Column, k: int) -> DataFrame:
    """``(id, match, score)``: at least the ``k`` best columns of every row, with a score above 0.

    ``rows`` has (id, key, weight), ``columns`` (key, match, weight), each pair once; ``n_rows``
    and ``n_columns`` say about how many pairs.  A score is the sum of both weights' products
    over the shared keys; a weight of minus infinity rules a match out.  Rows and columns are
    dealt to blocks, and each two blocks meet in one task, which returns its best columns only.
    So a key that nearly all rows share is spread over all tasks, and the pairs it makes are
    never shuffled.  What is shuffled grows with the tables, not with their product, until
    a table has more than BLOCKS * LARGEST_BLOCK weights.
    """

    def blocks(n: Column) -> Column:
        return F.greatest(F.lit(1), F.least(F.lit(BLOCKS), F.ceil(n / BLOCK)), F.ceil(n / LARGEST_BLOCK))

    count = {"row_block": blocks(n_rows), "column_block": blocks(n_columns)}

    def dealt(table: DataFrame, name: str, own: str, other: str) -> DataFrame:
        lists = table.groupBy(F.col(name).alias("id")).agg(F.collect_list(F.struct("key", "weight")).alias("held"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), count[other] - 1))
        packed = lists.select("id", F.col("held.key").alias("keys"), F.col("held.weight").alias("weights"))
        return packed.withColumn(own, F.pmod(F.xxhash64("id"), count[own])).withColumn(other, every).groupBy("row_block", "column_block")

    schema = "id string, match string, score double"
    return dealt(rows, "id", "row_block", "column_block").cogroup(dealt(columns, "match", "column_block", "row_block")).applyInArrow(
        lambda left, right: _best_of_block(left, right, k), schema
    )
