"""Structured Streaming jobs: the change-message archive, a current people table kept from the
change stream, redelivery removal, near-real-time fraud flags and orders carried to gold.

Every job keeps its progress in a checkpoint folder, so stopping and starting it again
continues where it left off; sinks are either file sinks (exactly-once through their
own log) or ``foreachBatch`` writers that are idempotent when a batch is replayed.
"""
