"""Helpers for running streaming queries and incrementally updating tables from micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import null_safe_join, union_all
from tallymill.sources.loading import upsert_into
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import CommitMetadata, Table, Warehouse


def process_micro_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> None:
    """Run ``process_batch`` on each available micro-batch, then stop or poll every ``interval``.

    Spark replays an unfinished batch after a restart, so ``process_batch`` must be idempotent.
    If no data is available, it is called once with an empty batch to ensure its tables exist.
    """
    processed_batch_ids = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch)
        processed_batch_ids.append(batch_id)

    checkpoint = warehouse.location / "_checkpoints" / checkpoint_name
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    writer.start(checkpointLocation=checkpoint.path).awaitTermination()
    if not processed_batch_ids:
        process_batch(warehouse.spark.createDataFrame([], stream.schema).limit(0))


@dataclass(frozen=True)
class ChangeSet:
    """The changes a batch made to a latest-state table, scoped to the batch's ids and partitions.

    Each commit to a downstream table records which version of the latest-state table it reflects.
    Diffing against that version yields the same changes when a batch is replayed after a restart,
    and no changes once they have been applied.
    """

    latest: Table
    ids: DataFrame
    partitions: list[str]

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata a target table must record when it applies this change set."""
        return {self.latest.location.name: self.latest.version}

    def before(self, target: Table) -> DataFrame:
        """Return the rows for the batch's ids as of the version last applied to ``target``."""
        return self._rows_of_batch(target.notes[self.latest.location.name])

    def after(self) -> DataFrame:
        """Return the current rows for the batch's ids."""
        return self._rows_of_batch(self.latest.version)

    def _rows_of_batch(self, version: int) -> DataFrame:
        return self.latest.read(self.partitions, version).join(
            self.ids, "id", "left_semi"
        )


def upsert_batch(latest: Table, batch: DataFrame) -> ChangeSet:
    """Upsert a batch into a latest-state table. Tombstones are stored like any other version."""
    partitions = latest.partitions_of(batch) if latest.exists else []
    upsert_into(latest, batch, partitions)
    return ChangeSet(latest, batch.select("id").distinct(), partitions)


def update_materialized_view(
    view_table: Table,
    changes: ChangeSet,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply a change set to a materialized view that is partitioned by the target table's key.

    ``transform`` derives the view from the latest rows. The layout lets a group's rows be read
    without scanning all ids. Only partitions that contain the batch's rows, either now or at the
    version last applied to ``target``, are rewritten.
    """
    new_rows = transform(changes.after())
    if partitions := view_table.partitions_of(
        union_all([transform(changes.before(target)), new_rows])
    ):
        unchanged_rows = view_table.read(partitions).join(
            changes.ids, "id", "left_anti"
        )
        view_table.replace_partitions(partitions, union_all([unchanged_rows, new_rows]))


def update_sums(
    target: Table,
    changes: ChangeSet,
    compute_contributions: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    count: str,
    basis: int = 0,
) -> None:
    """Incrementally update per-key sums by retracting old contributions and adding new ones.

    ``compute_contributions`` maps the latest rows to the keys and the columns to sum. ``count``
    names the row count column; keys whose count reaches 0 are removed. ``basis`` is the version of
    any other input to ``compute_contributions``. When it changes, old contributions can't be
    retracted, so all sums are recomputed.
    """
    metadata = {**changes.notes, "basis": basis}
    if target.notes.get("basis") != basis:
        target.replace(
            _sum_by(compute_contributions(changes.latest.read()), keys), notes=metadata
        )
        return
    old_contributions = compute_contributions(changes.before(target))
    retractions = old_contributions.withColumns(
        {name: -F.col(name) for name in old_contributions.columns if name not in keys}
    )
    delta = _sum_by(
        union_all([compute_contributions(changes.after()), retractions]), keys
    )
    with scratch_folder(old_contributions.sparkSession) as scratch:
        delta = materialize(delta, scratch)
        partitions = target.partitions_of(delta)
        sums = _sum_by(union_all([target.read(partitions), delta]), keys)
        target.replace_partitions(partitions, sums.filter(F.col(count) > 0), metadata)


def _sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in df.schema
            if field.name not in keys
        )
    )


def recompute_groups(
    target: Table,
    group_keys: DataFrame,
    recompute: Callable[[DataFrame], DataFrame],
    metadata: CommitMetadata,
) -> None:
    """Recompute selected groups of ``target``, for non-invertible aggregates such as a minimum.

    ``group_keys`` identifies the groups, and ``recompute`` returns their up-to-date rows.
    """
    with scratch_folder(group_keys.sparkSession) as scratch:
        group_keys = materialize(group_keys.distinct(), scratch)
        partitions = target.partitions_of(group_keys)
        if not partitions:
            target.annotate(metadata)
            return
        unchanged_rows = null_safe_join(
            target.read(partitions), group_keys, group_keys.columns, "left_anti"
        )
        target.replace_partitions(
            partitions, union_all([unchanged_rows, recompute(group_keys)]), metadata
        )
