"""Structured Streaming jobs: the same catalogue questions, kept current as data arrives.

Every job takes a streaming DataFrame (any source), writes through ``foreachBatch`` into
folders tagged with the micro-batch id, and keeps its progress and state in a checkpoint
folder. A micro-batch that is replayed after a failure overwrites its own folder, so
stopping and restarting at any point neither loses nor doubles rows; readers combine the
batch folders into the final table.
"""
