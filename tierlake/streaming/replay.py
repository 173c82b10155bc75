"""Replay archived messages to a stream one delivery batch at a time, reproducing the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierlake.sources.files import Folder, escape_glob
from tierlake.sources.table import rebalance_for_write


class MessageReplay:
    """Stage messages in a new folder in one parallel write, partitioned into deliveries by an integer expression."""

    def __init__(self, messages: DataFrame, delivery_expr: Column, root: str):
        self._messages = messages
        self._folder = Folder(messages.sparkSession, root)
        partitioned_df = rebalance_for_write(
            messages.withColumn("delivery", delivery_expr), ["delivery"]
        )
        partitioned_df.write.partitionBy("delivery").parquet(f"{root}/held")
        self._folder.make("released")
        self.deliveries = sorted(
            int(name.partition("=")[2]) for name in self._folder.glob("held/delivery=*")
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of released deliveries, including those released later."""
        reader = self._messages.sparkSession.readStream.schema(self._messages.schema)
        return reader.parquet(f"{escape_glob(self._folder.path)}/released/*")

    def release(self, delivery_id: int) -> None:
        """Make one delivery visible to the stream. Do nothing if ``delivery_id`` has no messages."""
        if delivery_id in self.deliveries:
            self._folder.move(f"held/delivery={delivery_id}", f"released/{delivery_id}")

    def feed(self, query: StreamingQuery) -> None:
        """Release the deliveries in order, waiting for the running query to process each one, then stop the query."""
        try:
            for delivery_id in self.deliveries:
                self.release(delivery_id)
                query.processAllAvailable()
        finally:
            query.stop()
