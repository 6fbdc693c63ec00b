"""What a job hands from one micro-batch to the next, kept in its work folder.

Spark repeats a micro-batch that failed before it was committed.  Tables are
therefore kept by batch id: a repeated batch starts from the same table as
before and overwrites its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import remove_dir, written_batches


class Carried:
    """One table per micro-batch in ``folder``; tables that no repeat can need are deleted.

    A run deletes only what it has written itself, so each restart leaves two
    tables behind.
    """

    def __init__(self, folder: str, fmt: str = "parquet"):
        self.folder, self.fmt = folder, fmt
        self.mine: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The table that the previous micro-batch left."""
        return spark.read.format(self.fmt).load(self.path(batch_id - 1)) if batch_id else None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Keep ``df`` for the next micro-batch and read it back."""
        df.write.mode("overwrite").format(self.fmt).save(self.path(batch_id))
        for old in [b for b in self.mine if b < batch_id - 1]:
            remove_dir(df.sparkSession, self.path(old))
            self.mine.remove(old)
        if batch_id not in self.mine:
            self.mine.append(batch_id)
        return df.sparkSession.read.schema(df.schema).format(self.fmt).load(self.path(batch_id))


def newest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table that the last micro-batch left in ``folder``."""
    batches = written_batches(spark, folder)
    return spark.read.parquet(f"{folder}/batch_id={batches[-1]}") if batches else None


class LatestStore:
    """A table with the latest row of every key, kept current by small additions.

    A micro-batch adds the latest row of each key that it holds.  Every
    ``every`` batches the additions are merged into a new whole table and
    deleted, so both the folder and the work of a reader stay in proportion to
    the number of keys.  An older row never replaces a newer one, so writing
    the same batch again changes nothing.
    """

    def __init__(self, folder: str, key: str, order: str, every: int = 16):
        self.folder, self.key, self.order, self.every = folder, key, order, every
        self.mine: list[str] = []

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c != self.key]
        last = F.max_by(F.struct(*values), F.col(self.order)).alias("_last")
        return rows.groupBy(self.key).agg(last).select(self.key, "_last.*")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        spark, added = rows.sparkSession, f"{self.folder}/added/batch_id={batch_id}"
        self._latest(rows).write.mode("overwrite").parquet(added)
        self.mine.append(added)
        if (batch_id + 1) % self.every == 0 and batch_id not in written_batches(spark, f"{self.folder}/whole"):
            whole = f"{self.folder}/whole/batch_id={batch_id}"
            self.table(spark).write.mode("overwrite").parquet(whole)
            for old in self.mine:
                remove_dir(spark, old)
            self.mine = [whole]

    def table(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The store's present content; ``schema`` is that of a store without any batch."""
        whole = written_batches(spark, f"{self.folder}/whole")[-1:]
        parts = [f"{self.folder}/whole/batch_id={b}" for b in whole]
        parts += [f"{self.folder}/added/batch_id={b}" for b in written_batches(spark, f"{self.folder}/added") if [b] > whole]
        return self._latest(spark.read.parquet(*parts)) if parts else spark.createDataFrame([], schema)


class InOrder:
    """Holds rows of a partitioned topic back until every partition has passed their time.

    Messages of one time may come from several partitions and in different
    micro-batches.  A row is released when all ``partitions`` have delivered a
    later time; so the rows reach ``step`` in the order of time, whatever
    batches they arrived in.  A partition that falls more than ``patience``
    behind the newest message no longer holds the others back, and what it
    delivers later is released at once.  ``time`` must not decrease within a partition.
    """

    def __init__(self, work: str, partitions: Sequence[int], partition: str = "kafka_partition", time: str = "msg_time", patience: str | None = None):
        self.partitions, self.partition, self.time = list(partitions), partition, time
        self.patience = F.expr(f"INTERVAL {patience}") if patience else None
        self.held, self.reached = Carried(f"{work}/held"), Carried(f"{work}/reached")
        self.folder = work
        self.step: Callable[[DataFrame, int], None] | None = None

    def __call__(self, step: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        self.step = step
        return self._run

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached = batch.groupBy(self.partition).agg(F.max(self.time).alias("reached"))
        rows, before = batch, self.reached.before(spark, batch_id)
        if before is not None:
            reached = reached.unionByName(before).groupBy(self.partition).agg(F.max("reached").alias("reached"))
            rows = batch.unionByName(self.held.before(spark, batch_id))
        all_reached = self.reached.write(reached, batch_id).filter(F.col(self.partition).isin(self.partitions))
        count, slowest, fastest = all_reached.agg(F.count("*"), F.min("reached"), F.max("reached")).first()
        passed = F.lit(slowest if count == len(self.partitions) else None).cast("timestamp")
        if self.patience is not None:
            passed = F.greatest(passed, F.lit(fastest).cast("timestamp") - self.patience)
        released = F.coalesce(F.col(self.time) < passed, F.lit(False))
        marked = rows.withColumn("_released", released).persist()
        try:
            self.held.write(marked.filter("NOT _released").drop("_released"), batch_id)
            self.step(marked.filter("_released").drop("_released"), batch_id)
        finally:
            marked.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Release all rows still held, once the input has ended.

        They form the batch after the last one.  If the job goes on after all,
        its next batch has the same number and takes their place, with them.
        """
        batches = written_batches(spark, self.held.folder)
        if batches:
            self.step(spark.read.parquet(self.held.path(batches[-1])), batches[-1] + 1)
