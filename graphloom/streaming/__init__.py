"""Structured Streaming jobs that keep nodes and edges current as extract files arrive.

Every job reads a folder that receives extract files (in any order), keeps its
progress in a checkpoint folder, and writes each micro-batch through
``foreachBatch`` into a folder named after the batch id.  A batch replayed after
a stop overwrites its own folder, so a restart neither loses nor doubles rows.
"""
