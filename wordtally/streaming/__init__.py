"""Structured Streaming jobs: per-micro-batch counts, event-time windows and replays.

Arrival mode (the default for streams): every micro-batch is its own window, counts restart each
batch and are written by ``foreachBatch`` under the batch id, so a re-run batch rewrites the same
output.  Timestamp mode: ``window`` on the record time with a watermark, emitted once per window.
"""
