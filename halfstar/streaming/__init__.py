"""Structured Streaming jobs: ingest, dedupe, running statistics, daily
volume with late data, scoring against a fixed model and model refresh.

Every job keeps its progress in a checkpoint folder under the shared work
folder, so a stopped job resumes where it left off.  Outputs are either a
file sink (exactly-once through its commit log) or versioned snapshots
written from ``foreachBatch`` under the batch id, so a replayed batch
rewrites its own version instead of adding a second copy.

Large streaming state (the de-duplication of event ids) is best kept in the
RocksDB state store: set ``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``
before a job first starts.
"""
