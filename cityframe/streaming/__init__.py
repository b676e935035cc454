"""Incremental analyses on Structured Streaming.

Each job reads new files of a landing folder as a stream, and a ``foreachBatch``
function writes the micro-batch's partial aggregates to a partition of its own
(``sink.BatchTable``).  A replayed batch, after a failure or a restart from the
checkpoint, replaces that partition, and results sum over all of them: no row is
lost or counted twice.
"""
