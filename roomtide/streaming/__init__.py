"""Streaming jobs, invoked the same way as the batch jobs in ``plans``.

Each job processes the input files added since its last run against the same store, then stops. Late rows
are never dropped. Only the day close job uses a watermark and evicts state; the other jobs should use the
RocksDB state store, which ``build_session`` configures.
"""
