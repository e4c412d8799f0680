"""Prune a large table by id without shuffling it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

WORD_BITS = 64
# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of ids.
MAX_WORDS = 1 << 20
# Sparse ids set at most one in this many bits, which keeps the false positive rate low.
BITS_PER_ID = 8
# Blocks of 2 ** CELL_BITS ids are bucketed into N_CELLS cells, then merged into bounded ranges.
N_CELLS, CELL_BITS, MAX_RANGES = 1021, 10, 16


def prune_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Filter to the ids in ``ids_df`` plus possible false positives, keeping all rows of each."""
    return IdFilter(ids_df, id_column).matching(df)


@dataclass
class IdFilter:
    """Approximate membership filter for the ids in ``wanted``, using ranges and a bounded bitmap.

    The ranges enable Parquet page skipping. The bitmap is exact if it has a bit for every id from
    the minimum to the maximum; otherwise ids share bits, causing false positives. ``wanted`` is
    read twice, so it should be materialized.
    """

    wanted: DataFrame
    column: str
    max_words: int = MAX_WORDS

    def matching(self, df: DataFrame) -> DataFrame:
        """Return all rows of each id that passes the filter, including false positives."""
        return self._probe(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``matching``."""
        return self._probe(df, "left_anti")

    @cached_property
    def _cells(self) -> list[Row]:
        """Sorted ``(min id, max id, count)`` statistics for each non-empty cell."""
        cell = F.pmod(F.shiftright(self.column, CELL_BITS), F.lit(N_CELLS)).alias(
            "cell"
        )
        aggs = (agg_func(self.column) for agg_func in (F.min, F.max, F.count))
        cell_stats = (
            self.wanted.filter(F.isnotnull(self.column)).groupBy(cell).agg(*aggs)
        )
        return sorted(cell_stats.drop("cell").collect())

    def _ranges(self) -> list[tuple[int, int]]:
        """Return id ranges that cover all cells and exclude the widest gaps between them."""
        min_id = max_id = self._cells[0][0]
        gaps = []
        for cell_min, cell_max, _ in self._cells:
            if cell_min - max_id > 1 << CELL_BITS:
                gaps.append((max_id, cell_min))
            max_id = max(max_id, cell_max)
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds = [
            min_id,
            *(bound for gap in sorted(widest_gaps) for bound in gap),
            max_id,
        ]
        return list(zip(bounds[::2], bounds[1::2]))

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        if not self._cells:
            return df.limit(0) if how == "left_semi" else df
        ranges = self._ranges()
        n_ids = sum(cell[2] for cell in self._cells)
        n_bits = self.max_words * WORD_BITS
        # Prefer collisions between adjacent ids, since records close in time tend to have close ids.
        shift = (
            min(ranges[-1][1] - ranges[0][0], n_ids * BITS_PER_ID) // n_bits
        ).bit_length()
        bit_index = F.pmod(F.shiftright(self.column, shift), F.lit(n_bits))
        word_index = F.floor(bit_index / WORD_BITS)
        bit_offset = (bit_index % WORD_BITS).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
        bitmap = self.wanted.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        is_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_offset) == 1)
        in_range = F.expr(
            " OR ".join(f"{self.column} BETWEEN {lo}L AND {hi}L" for lo, hi in ranges)
        )
        return df.join(F.broadcast(bitmap), is_set & in_range, how)
