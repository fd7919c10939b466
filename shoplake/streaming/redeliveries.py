"""Deduplicate an at-least-once stream into a table with one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from shoplake.operators.logs import MESSAGE_KEY, first_deliveries
from shoplake.operators.ranges import build_overlap_filter
from shoplake.session import cached
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchId, BatchTable
from shoplake.sources.tables import SCHEMAS
from shoplake.streaming.job import LiveTable

_BITMAP_KEY = ["topic", "partition_id", "word"]
_WORD_INDEX_EXPR = "shiftright(msg_offset, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(msg_offset & 63))"
# Sort key that keeps a partition's bitmap words contiguous and ordered: a 22-bit hash, then a 40-bit word index.
_POSITION_EXPR = "shiftleft(shiftrightunsigned(xxhash64(topic, partition_id), 42), 40) + pmod(word, shiftleft(1L, 40))"
_WORDS_PER_RANGE = 1 << 10


class UniqueMessages(LiveTable):
    """Appends each message's first delivery to the table.

    Redeliveries are detected no matter how late they arrive. Seen offsets are tracked in a bitmap with 64
    consecutive offsets per row, and each batch reads only the rows near its own offsets.
    Spark's ``dropDuplicates`` would keep an arbitrary delivery within a batch rather than the first.

    If batches arrive out of order, a delivery may be older than the one already written. Such deliveries are
    stored separately, and ``read`` returns the earliest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendOnlyTable(
            spark, f"{folder}/messages", SCHEMAS["topic_messages"]
        )
        self._overtaken = BatchTable(
            spark, f"{folder}/overtaken", SCHEMAS["topic_messages"], first_deliveries
        )
        schema = "topic string, partition_id bigint, word bigint, bits bigint, latest timestamp_ntz, position bigint"
        self._seen = BatchTable(
            spark, f"{folder}/seen", schema, _merge_bitmaps, sort_by="position"
        )

    def read(self) -> DataFrame:
        written = self.table.read()
        if self._overtaken.is_new():
            return written
        out_of_order = self._overtaken.read()
        duplicates = written.join(
            out_of_order, list(MESSAGE_KEY), "left_semi"
        ).unionByName(out_of_order)
        return written.join(out_of_order, list(MESSAGE_KEY), "left_anti").unionByName(
            first_deliveries(duplicates)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        if not self._seen.pending([batch]):
            return
        words = rows.selectExpr(
            "topic",
            "partition_id",
            f"{_WORD_INDEX_EXPR} AS word",
            f"{_BIT_MASK_EXPR} AS bits",
            "consumed_at AS latest",
        )
        with cached(_merge_bitmaps(words)) as bitmaps, cached(
            self._seen_of(bitmaps)
        ) as seen:
            deliveries = (
                first_deliveries(rows)
                .withColumn("word", expr(_WORD_INDEX_EXPR))
                .join(seen, _BITMAP_KEY, "left")
            )
            is_new = expr(f"(coalesce(bits, 0) & {_BIT_MASK_EXPR}) = 0")
            # Write the bitmap state last, so a retry after a failure between writes finds it unchanged.
            self.table.add(deliveries.filter(is_new).select(*rows.columns), batch)
            out_of_order = deliveries.filter(
                ~is_new & (col("consumed_at") < col("latest"))
            )
            if not (seen.isEmpty() or out_of_order.isEmpty()):
                self._overtaken.add(out_of_order.select(*rows.columns), batch)
            self._seen.add(bitmaps, batch)

    def _seen_of(self, bitmaps: DataFrame) -> DataFrame:
        in_range = build_overlap_filter(
            bitmaps.select("position", "position"), "position", _WORDS_PER_RANGE
        )
        return self._seen.read(
            lambda df: df.filter(in_range).join(bitmaps, _BITMAP_KEY, "left_semi")
        )


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    merged = words.groupBy(*_BITMAP_KEY).agg(
        bit_or("bits").alias("bits"), F.max("latest").alias("latest")
    )
    return merged.withColumn("position", expr(_POSITION_EXPR))
