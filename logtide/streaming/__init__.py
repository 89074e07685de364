"""Structured Streaming jobs.

Every job takes its source, sink and checkpoint locations as arguments, reads its
topic from the earliest record, and survives stops: progress lives in the
checkpoint, and sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes that replace a whole ``batch_id=N`` folder, so a replayed
micro-batch changes nothing. Jobs run with ``trigger(availableNow=True)`` by
default (process what has landed, then stop); pass ``trigger`` to run
continuously instead.
"""
