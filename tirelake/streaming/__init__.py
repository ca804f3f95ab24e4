"""Structured Streaming forms of the shop's stateful rules.

Every stream reads request-log files, drops re-delivered copies of a
``seq`` with bounded state, and writes through ``foreachBatch`` into a sink
folder, one sub-folder per micro-batch id, so a replayed batch overwrites
itself and a restart from the checkpoint never counts a request twice.
"""
