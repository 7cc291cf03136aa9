"""A streaming sink that upserts into a stored table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators.quotes import usable_quotes
from hedgerow.plans.deliveries import Delivery, record_delivery
from hedgerow.sources.folders import new_run_folder
from hedgerow.sources.stored import Layout, StoredTable


class LiveTable:
    """The table ``name`` in ``out_dir``, upserted on ``keys`` after every micro-batch.

    The checkpoint is stored next to the table, so a later run with the same ``out_dir`` resumes where this one
    stopped. Spark replays an interrupted batch, which is safe because upserts are idempotent.

    By default, a run processes all available files and stops. With ``poll_every``, such as '5 minutes', it
    polls for new files until its query is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        out_dir: str | None = None,
        poll_every: str | None = None,
        closes_layout: Layout = Layout(),
    ):
        path = f"{out_dir or new_run_folder(spark)}/{name}"
        self._table = StoredTable(spark, path)
        self._closes = StoredTable(spark, f"{path}_closes", layout=closes_layout)
        self._checkpoint = f"{path}_checkpoint"
        self._keys = keys
        self._trigger = (
            {"processingTime": poll_every} if poll_every else {"availableNow": True}
        )

    def read(self) -> DataFrame | None:
        """Return the table as of the last completed batch, or None if no batch has completed."""
        return self._table.read() if self._table.exists() else None

    def follow_aggregate(self, aggregate_df: DataFrame) -> DataFrame:
        """Upsert the results of a streaming aggregation and return the table when the query terminates."""
        return self._follow(aggregate_df, lambda batch_df: batch_df)

    def follow_quotes(
        self,
        quotes: DataFrame,
        fields: Mapping[str, str],
        compute_updates: Callable[[Delivery], DataFrame],
    ) -> DataFrame:
        """Update the table from a stream of normalised quotes and return it when the query terminates.

        Corrections can arrive years late, so no watermark could safely evict a day's state. The daily closes of
        ``fields`` per ticker root are therefore kept in a second stored table instead of in executor memory.
        ``compute_updates`` returns the rows to upsert for each batch.
        """
        valid_quotes = usable_quotes(quotes, fields)
        return self._follow(
            valid_quotes,
            lambda batch_df: compute_updates(
                record_delivery(self._closes, batch_df, ["ticker_root"], fields)
            ),
        )

    def _follow(
        self, stream_df: DataFrame, compute_updates: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._table.merge(compute_updates(batch_df), self._keys)

        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self._checkpoint
        )
        writer.foreachBatch(upsert_batch).trigger(
            **self._trigger
        ).start().awaitTermination()
        return self._table.read()
