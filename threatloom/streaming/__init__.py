"""Structured Streaming versions of the ingest, feature and scoring jobs.

Every query runs from a checkpoint folder, so stopping and restarting it
neither loses nor repeats rows: plain appends use Spark's file sink (its
metadata log makes each micro-batch's output commit exactly once), and
merges into state tables run in ``foreachBatch`` as versioned snapshots
tagged with the micro-batch id, so a replayed micro-batch changes nothing.
"""
