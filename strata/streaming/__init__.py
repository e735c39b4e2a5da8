"""Structured Streaming jobs: decoding, indexing, running counts and sketches.

Every job writes through a checkpointed query.  Multi-output steps use
``foreachBatch`` and write every batch attempt to its own folder; readers keep
the latest attempt of each batch, so a batch replayed after a failure replaces
what it wrote before instead of adding to it, and nothing is deleted.
"""
