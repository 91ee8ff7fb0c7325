"""Batched contract calls made from executors: name, symbol, decimals, totalSupply per token.

Requests (``token_address``, ``method``, ``selector``) are spread over a bounded number of
partitions and each task sends them in batches through a caller, so the calls run in parallel
and no address list passes through the driver. Every call may fail on its own, which gives a row
with ``success = false`` and empty data. When a whole request fails (a timeout, an HTTP error, an
unreadable or incomplete reply), it says nothing about the calls: it is tried again, and then the
task fails, so that no token is stored from a fault of the network.

The caller is supplied by the user: ``caller_factory()`` runs once per task (on the executor)
and returns an object with ``call(batch) -> results``, where ``batch`` is a list of
``(address, selector)`` and ``results`` a list of ``(success, return_bytes)`` in the same order.
``JsonRpcCaller`` is one such caller, sending ``eth_call`` requests in JSON-RPC batches.

Spark may run a task again, so callers must be safe to repeat (read-only calls are), and the
results should be stored before they are used more than once.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "token_address string, method string, success boolean, return_data binary"
DEFAULT_BATCH = 500
DEFAULT_PARTITIONS = 16


class JsonRpcCaller:
    """Read-only ``eth_call`` requests sent as JSON-RPC batches to one node URL."""

    def __init__(self, url: str, timeout: int = 30, attempts: int = 3, pause: float = 2.0):
        self.url = url
        self.timeout = timeout
        self.attempts = attempts
        self.pause = pause

    def _replies(self, request: urllib.request.Request, size: int) -> dict:
        for attempt in range(self.attempts):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    replies = {r.get("id"): r for r in json.loads(response.read())}
                if all(i in replies for i in range(size)):
                    return replies
                fault: Exception | None = None
            except (OSError, ValueError, AttributeError) as e:
                fault = e
            time.sleep(self.pause * attempt)
        raise RuntimeError(f"no complete reply to a batch of {size} calls after {self.attempts} attempts") from fault

    def call(self, batch: Sequence[tuple[str, str]]) -> list[tuple[bool, bytes]]:
        payload = [
            {"jsonrpc": "2.0", "id": i, "method": "eth_call", "params": [{"to": to, "data": "0x" + selector}, "latest"]}
            for i, (to, selector) in enumerate(batch)
        ]
        request = urllib.request.Request(
            self.url, data=json.dumps(payload).encode(), headers={"Content-Type": "application/json"}, method="POST"
        )
        replies = self._replies(request, len(batch))
        out = []
        for i in range(len(batch)):
            reply = replies[i]
            result = reply.get("result")
            if "error" in reply or not isinstance(result, str):
                out.append((False, b""))
                continue
            try:
                out.append((True, bytes.fromhex(result[2:] if result.startswith("0x") else result)))
            except ValueError:
                out.append((False, b""))
        return out


def _call_partition(caller_factory: Callable[[], object], batch_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = caller_factory()
        pending: list[tuple[str, str, str]] = []

        def flush() -> pa.RecordBatch:
            results = caller.call([(a, s) for a, _, s in pending])
            return pa.RecordBatch.from_pydict(
                {
                    "token_address": [a for a, _, _ in pending],
                    "method": [m for _, m, _ in pending],
                    "success": [bool(ok) for ok, _ in results],
                    "return_data": [bytes(data or b"") for _, data in results],
                },
                schema=pa.schema(
                    [("token_address", pa.string()), ("method", pa.string()), ("success", pa.bool_()), ("return_data", pa.binary())]
                ),
            )

        for rb in batches:
            cols = rb.to_pydict()
            for a, m, s in zip(cols["token_address"], cols["method"], cols["selector"]):
                pending.append((a, m, s))
                if len(pending) >= batch_size:
                    yield flush()
                    pending = []
        if pending:
            yield flush()

    return run


def fetch_token_calls(
    requests: DataFrame,
    caller_factory: Callable[[], object],
    batch_size: int = DEFAULT_BATCH,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Results of ``requests`` (token_address, method, selector) as ``RESULT_SCHEMA`` rows.

    ``partitions`` caps how many tasks call the node at once.
    """
    spread = requests.repartition(partitions, F.col("token_address"))
    return spread.mapInArrow(_call_partition(caller_factory, batch_size), RESULT_SCHEMA)
