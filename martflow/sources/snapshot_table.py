"""Keyed Parquet tables updated through atomic snapshot commits."""

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.operators.pruning import IdFilter
from martflow.session import SHARD_ID_BITS
from martflow.sources.files import Folder
from martflow.sources.journal import Journal
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import create_empty_df, union_all

MAX_SHARDS = 4096
# Up to this many shards, each task writes its own file per shard to avoid a shuffle.
SMALL_SHARD_COUNT = 4

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def shard_by_id_range(spark: SparkSession, column: str) -> str:
    """Shard by ID range. Recent records have nearby IDs, so they fall into few shards."""
    return f"shiftright({column}, {SHARD_ID_BITS.of(spark)})"


def shard_by_month(column: str) -> str:
    return f"year({column}) * 12 + month({column})"


def shard_by_hash(expression: str, shard_count: int) -> str:
    return f"pmod(xxhash64({expression}), {shard_count})"


class SnapshotTable:
    """A copy-on-write table for state that cannot be rebuilt from its inputs.

    A merge writes the affected shards to a new directory, then appends a single journal record
    listing the current directory of every shard. Readers use the latest commit, so a partially
    completed merge is never visible and is safe to retry.

    ``shard_by`` is an integer SQL expression. It is fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, shard_by: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._commits = Journal(spark, f"{path}/commits")
        self._shard_by = (self._commits.last() or {}).get("shard_by", shard_by)
        self._shard = F.expr(
            f"string(coalesce(pmod({self._shard_by}, {MAX_SHARDS}), 0))"
        )

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given shards."""
        shard_dirs = self._live_folders()
        selected_shards = (
            shard_dirs.keys() if shards is None else shard_dirs.keys() & shards
        )
        if not selected_shards:
            return create_empty_df(self.spark, self.schema)
        paths = (f"{self.path}/{shard_dirs[shard]}" for shard in selected_shards)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def shards_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct shard IDs for ``df``: at most ``MAX_SHARDS`` short strings."""
        return {row[0] for row in df.select(self._shard).distinct().collect()}

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
        more_shards: Collection[str] = (),
        id_column: str | None = None,
    ) -> None:
        """Rewrite the shards affected by ``changes_df`` as ``merge_fn(existing_df, changes_df)``.

        A stream replays its last micro-batch after a restart. The merge is skipped if ``batch_id``
        matches the latest commit, which gives additive merges exactly-once semantics.

        Pass ``id_column`` if ``merge_fn`` handles each ID independently. A batch touches few of a
        shard's IDs, and rows with other IDs are then copied without a shuffle.
        """
        if not self._has_merged(batch_id):
            shards = self.shards_of(changes_df).union(more_shards)
            id_filter = IdFilter(changes_df, id_column) if id_column else None
            self._rewrite(shards, changes_df, merge_fn, batch_id, id_filter)

    def upsert(self, df: DataFrame, keys: list[str]) -> None:
        """Insert the rows in ``df``, replacing all existing rows with matching keys."""

        def replace_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return existing_df.join(changes_df, keys, "left_anti").unionByName(
                changes_df
            )

        self.merge(df, replace_by_key)

    def accumulate(
        self,
        df: DataFrame,
        keys: list[str],
        batch_id: int,
        **agg_fns: Callable[[str], Column],
    ) -> None:
        """Merge ``df`` into the stored aggregates for each key, exactly once per batch.

        Non-key columns are summed unless ``agg_fns`` specifies another aggregate such as ``F.max``.
        ``df`` is consumed exactly once, even for a replayed batch, as stateful streaming requires.
        """
        measures = [
            name for name in StructType.fromDDL(self.schema).names if name not in keys
        ]
        agg_exprs = [agg_fns.get(name, F.sum)(name).alias(name) for name in measures]

        def merge_aggregates(
            existing_df: DataFrame, changes_df: DataFrame
        ) -> DataFrame:
            return existing_df.unionByName(changes_df).groupBy(*keys).agg(*agg_exprs)

        with ScratchSpace(self.spark) as scratch:
            aggregated_df = df.groupBy(*keys).agg(*agg_exprs)
            aggregated_df, shards = scratch.keep_observed(
                aggregated_df, F.collect_set(self._shard)
            )
            if not self._has_merged(batch_id):
                self._rewrite(set(shards), aggregated_df, merge_aggregates, batch_id)

    def superseded_folders(self) -> list[str]:
        """List directories not in the current snapshot, for a retention job to expire by age."""
        current_dirs = set(self._live_folders().values())
        write_ids = Folder(self.spark, f"{self.path}/data").names()
        all_dirs = (
            path
            for write_id in write_ids
            for path in self._folders_of(write_id).values()
        )
        return sorted(
            f"{self.path}/{path}" for path in all_dirs if path not in current_dirs
        )

    def _has_merged(self, batch_id: int | None) -> bool:
        return (
            batch_id is not None
            and (self._commits.last() or {}).get("batch_id") == batch_id
        )

    def _rewrite(
        self,
        shards: set[str],
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None,
        id_filter: IdFilter | None = None,
    ) -> None:
        if not shards:
            return
        position = len(self._commits)
        current_dirs = self._live_folders()
        existing_df, unchanged_dfs = self.read(shards), []
        if id_filter is not None and not shards.isdisjoint(current_dirs):
            existing_df, unchanged_dfs = id_filter.matching(existing_df), [
                id_filter.others(existing_df)
            ]
        merged_df = (
            merge_fn(existing_df, changes_df)
            .to(existing_df.schema)
            .withColumn("shard", self._shard)
        )
        if len(shards) > SMALL_SHARD_COUNT:
            merged_df = merged_df.hint("rebalance", "shard")
        output_df = union_all(
            [merged_df, *(df.withColumn("shard", self._shard) for df in unchanged_dfs)]
        )
        write_id = uuid4().hex
        output_df.write.partitionBy("shard").parquet(f"{self.path}/data/{write_id}")
        retained_dirs = {
            shard: path for shard, path in current_dirs.items() if shard not in shards
        }
        new_dirs = self._folders_of(write_id)
        if conflicts := retained_dirs.keys() & new_dirs.keys():
            raise ValueError(
                f"a merge would replace shards that it never read: {sorted(conflicts)}"
            )
        commit = {
            "batch_id": batch_id,
            "shard_by": self._shard_by,
            "folders": retained_dirs | new_dirs,
        }
        self._commits.append(commit, position)

    def _live_folders(self) -> dict[str, str]:
        return (self._commits.last() or {}).get("folders", {})

    def _folders_of(self, write_id: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.path}/data/{write_id}").names()
        shards = (
            name.removeprefix("shard=") for name in names if name.startswith("shard=")
        )
        return {shard: f"data/{write_id}/shard={shard}" for shard in shards}
