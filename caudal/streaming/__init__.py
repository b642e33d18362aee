"""Structured Streaming jobs: profiles, delivered-file ingest and daily counts.

Every sink is a ``foreachBatch`` that writes the batch's rows to a fresh
``batch=<id>/attempt=<uuid>`` folder and then records the attempt in a commit
marker. A batch replayed after a restart finds its marker and writes nothing,
or, if the earlier attempt never committed, writes a new attempt; readers
take only committed attempts, so each input file counts exactly once and no
folder is ever replaced.
"""
