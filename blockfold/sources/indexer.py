"""The indexer service as a parallel Spark source: one partition per request chunk.

A block range is cut into chunks of at most 500 blocks counted from its start; each chunk is one
``InputPartition``, fetched by one task, so a long backfill spreads over the cluster instead of
running serially on one machine. Each response line becomes one row with the requested range
and the time it was received; parsing and flattening are left to ``sources.documents``.

Transports (option ``transport``):

- ``http`` (default): POST a JSON body to option ``url`` and read the JSON-lines response; a
  non-200 status fails the task (Spark retries it). Option ``body`` replaces the default request, a
  JSON object of type, flags and fields; ``fromBlock`` and ``toBlock`` of the chunk are added.
- ``files``: read the recorded response of a chunk from ``<folder>/<from>-<to>.jsonl`` or from the
  text files in ``<folder>/chunk=<from>-<to>/``; a chunk without either is an error, as its lines
  would be missing. Used offline.
- ``history``: answer from Parquet files in ``folder`` with the columns ``block_number`` and ``line``, which
  hold one document a line and serve any range. Used to replay a recorded history.

Register once per session with ``register(spark)``, then
``spark.read.format("blockfold_indexer").options(start=..., end=...).load()``.

As a stream, the source follows the service from option ``start`` up to its highest block, which ``http`` reads
from option ``head_url`` (a JSON number, or an object with ``number``). The offset is the next height to request,
so a restarted query goes on after the last finished batch, and a failed request fails its batch.
``streaming.follow`` stores such a stream.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.request
from collections.abc import Iterator

import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from blockfold.operators.offsets import CHUNK_SIZE

SOURCE_NAME = "blockfold_indexer"
LINE_SCHEMA = "request_from bigint, request_to bigint, received_at timestamp, line_number bigint, line string"
# What one request asks for: all blocks of its range with every field that the landing tables need.
FIELDS = {
    "block": ["number", "timestamp", "hash", "gasUsed", "gasLimit"],
    "transaction": ["transactionIndex", "hash", "from", "to", "value", "gas", "gasPrice"],
    "trace": ["transactionIndex", "traceAddress", "type", "error", "callType", "callFrom", "callTo", "callValue"],
    "log": ["transactionIndex", "logIndex", "address", "data", "topics"],
}
DEFAULT_REQUEST = {
    "type": "evm",
    "includeAllBlocks": True,
    "transactions": [{}],
    "traces": [{}],
    "logs": [{}],
    "fields": {part: dict.fromkeys(names, True) for part, names in FIELDS.items()},
}
HTTP_TIMEOUT_SECONDS = 30
HISTORY_BATCH_LINES = 64


class ChunkPartition(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start = start
        self.end = end


def chunk_bounds(start: int, end: int, size: int = CHUNK_SIZE) -> list[tuple[int, int]]:
    return [(s, min(s + size - 1, end)) for s in range(start, end + 1, size)]


def request_body(start: int, end: int, template: dict) -> bytes:
    """The request for one chunk: the template with the chunk's block range."""
    return json.dumps({**template, "fromBlock": start, "toBlock": end}).encode()


def request_text(start: Column, end: Column, template: dict = DEFAULT_REQUEST) -> Column:
    """The request for each row's block range, as JSON text."""
    rest = json.dumps(template)[1:]
    return F.concat(F.lit('{"fromBlock": '), start, F.lit(', "toBlock": '), end, F.lit(", "), F.lit(rest))


def _fetch_http(url: str, start: int, end: int, template: dict) -> Iterator[str]:
    request = urllib.request.Request(url, data=request_body(start, end, template), headers={"Content-Type": "application/json"}, method="POST")
    with urllib.request.urlopen(request, timeout=HTTP_TIMEOUT_SECONDS) as response:
        if response.status != 200:
            raise RuntimeError(f"indexer returned {response.status} for blocks {start}-{end}")
        for raw in response:
            yield raw.decode("utf-8", errors="replace").rstrip("\r\n")


def _fetch_files(folder: str, start: int, end: int) -> Iterator[str]:
    single = os.path.join(folder, f"{start}-{end}.jsonl")
    parted = os.path.join(folder, f"chunk={start}-{end}")
    if os.path.isfile(single):
        paths = [single]
    elif os.path.isdir(parted):
        paths = sorted(os.path.join(parted, n) for n in os.listdir(parted) if not n.startswith((".", "_")))
    else:
        raise FileNotFoundError(f"no recorded response for blocks {start}-{end} in {folder}")
    for path in paths:
        with open(path, encoding="utf-8") as f:
            for raw in f:
                yield raw.rstrip("\r\n")


def _fetch_history(folder: str, start: int, end: int) -> Iterator[str]:
    height = ds.field("block_number")
    # Lines are long, so files are read one after another and in small batches, not side by side.
    streamed = ds.ParquetFileFormat(use_buffered_stream=True, pre_buffer=False)
    found = ds.dataset(folder, format=streamed).scanner(
        columns=["block_number", "line"],
        filter=(height >= start) & (height <= end),
        batch_size=HISTORY_BATCH_LINES,
        batch_readahead=1,
        fragment_readahead=1,
        use_threads=False,
    )
    yield from found.to_table().sort_by("block_number")["line"].to_pylist()


class IndexerClient:
    """Requests to the service as the options of a read describe them."""

    def __init__(self, options: dict[str, str]):
        self.chunk_size = int(options.get("chunk_size", CHUNK_SIZE))
        self.transport = options.get("transport", "http")
        self.url = options.get("url")
        self.head_url = options.get("head_url")
        self.folder = options.get("folder")
        self.body = json.loads(options.get("body", json.dumps(DEFAULT_REQUEST)))

    def chunks(self, start: int, end: int) -> list[InputPartition]:
        return [ChunkPartition(s, e) for s, e in chunk_bounds(start, end, self.chunk_size)]

    def rows(self, partition: ChunkPartition) -> Iterator[tuple]:
        if self.transport == "files":
            lines = _fetch_files(self.folder, partition.start, partition.end)
        elif self.transport == "history":
            lines = _fetch_history(self.folder, partition.start, partition.end)
        else:
            lines = _fetch_http(self.url, partition.start, partition.end, self.body)
        for i, line in enumerate(lines):
            yield (partition.start, partition.end, dt.datetime.now(dt.timezone.utc), i, line)

    def head(self) -> int | None:
        """The highest block that the service holds."""
        if self.transport == "history":
            heights = ds.dataset(self.folder, format="parquet").scanner(columns=["block_number"]).to_batches()
            return max((pc.max(batch["block_number"]).as_py() for batch in heights if batch.num_rows), default=None)
        if self.transport == "http" and self.head_url:
            with urllib.request.urlopen(self.head_url, timeout=HTTP_TIMEOUT_SECONDS) as response:
                answer = json.load(response)
            return int(answer["number"] if isinstance(answer, dict) else answer)
        raise ValueError("following the indexer takes transport 'history', or 'http' with a head_url")


class IndexerReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.client = IndexerClient(options)
        self.start = int(options["start"])
        self.end = int(options["end"])

    def partitions(self) -> list[InputPartition]:
        return self.client.chunks(self.start, self.end)

    def read(self, partition: ChunkPartition):
        return self.client.rows(partition)


class IndexerStreamReader(DataSourceStreamReader):
    """Offsets are ``{"next": height}``, the first height that is not requested yet."""

    def __init__(self, options: dict[str, str]):
        self.client = IndexerClient(options)
        self.start = int(options["start"])
        self.next = max(self.start, int(options.get("finished", self.start - 1)) + 1)

    def initialOffset(self) -> dict:
        return {"next": self.start}

    def latestOffset(self) -> dict:
        # A replica of the service may lag behind what was read before; heights are never read again for it.
        head = self.client.head()
        self.next = max(self.next, self.next if head is None else head + 1)
        return {"next": self.next}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.client.chunks(start["next"], end["next"] - 1)

    def read(self, partition: ChunkPartition):
        return self.client.rows(partition)


class IndexerDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return IndexerReader(dict(self.options))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return IndexerStreamReader(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(IndexerDataSource)


def read_block_range(spark: SparkSession, start: int, end: int, **options: str):
    """Lines the indexer returns for ``[start, end]``, one Spark partition per chunk."""
    register(spark)
    return (
        spark.read.format(SOURCE_NAME)
        .option("start", str(start))
        .option("end", str(end))
        .options(**{k: str(v) for k, v in options.items()})
        .load()
    )
