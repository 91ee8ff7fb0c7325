"""blockfold: Spark jobs that turn raw Ethereum-style chain data into transfer tables and daily marts.

The package is a set of functions from DataFrames to DataFrames plus a few jobs that read and
write Parquet. Sub-packages:

- ``functions``: column expressions (hex and decimal parsing, topics, ABI results).
- ``sources``: typed readers for the raw tables, the indexer's JSON lines and the token cache.
- ``operators``: cleaning, landing, transfer decoding, token dimension, marts and quality reports.
- ``sinks``: block-bucketed Parquet storage, insert-if-absent and range replacement.
- ``plans``: whole runs (the transfer pipeline and the relational refresh).
- ``streaming``: Structured Streaming versions of ingest and marts.
"""

__version__ = "0.1.0"
