"""Following the chain: new blocks are requested from the indexer as they appear, and stored as lines.

The stream's checkpoint keeps the next height to request. Lines go to a streaming file sink, whose log names the
files of finished batches only. So a stream that stops anywhere and starts again neither loses a block nor stores
one twice. The stored lines have the columns that ``streaming.ingest`` takes from its source folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockfold.operators.offsets import DEFAULT_START_BLOCK, next_block_range
from blockfold.schemas import BLOCK_DOCUMENT_LINES
from blockfold.sources import indexer

# Line ids are the first height of the request times this, plus the line's number in the response.
LINES_PER_REQUEST = 1 << 24


def resume_height(offsets: DataFrame, pipeline: str) -> int:
    """The height after the pipeline's last finished block."""
    row = next_block_range(offsets).filter(F.col("pipeline_name") == pipeline).select("next_start").first()
    return DEFAULT_START_BLOCK if row is None else int(row[0])


@dataclass
class IndexerFollower:
    """A restartable stream of indexer lines from height ``start`` into ``folder``.

    ``options`` are those of ``sources.indexer``. ``start`` only counts when the checkpoint is new.
    """

    spark: SparkSession
    folder: str
    checkpoint_dir: str
    start_height: int
    options: dict[str, str] = field(default_factory=dict)

    def start(self, processing_time: str | None = None) -> StreamingQuery:
        """Read up to the service's highest block and end, or go on and ask again every ``processing_time``."""
        indexer.register(self.spark)
        self.spark.createDataFrame([], BLOCK_DOCUMENT_LINES).write.mode("ignore").parquet(self.folder)
        finished = self.lines().agg(F.max("request_to")).first()[0]
        reader = self.spark.readStream.format(indexer.SOURCE_NAME).options(**self.options).option("start", str(self.start_height))
        if finished is not None:
            reader = reader.option("finished", str(finished))
        line_id = (F.col("request_from") * LINES_PER_REQUEST + F.col("line_number")).alias("line_id")
        writer = reader.load().select(line_id, "request_from", "request_to", "received_at", "line").writeStream.format("parquet")
        writer = writer.option("path", self.folder).option("checkpointLocation", self.checkpoint_dir)
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    def lines(self) -> DataFrame:
        """The lines of all finished batches."""
        return self.spark.read.schema(BLOCK_DOCUMENT_LINES).parquet(self.folder)
