"""Structured Streaming jobs: lake ingest, zone metrics, vehicle state with alerts, expense arrivals.

Every job keeps its progress in a checkpoint folder, so a restarted job
resumes where it stopped without losing or repeating a micro-batch.  The
batch models in `fleetlens.operators.microbatch` compute the same final
tables in one batch plan.
"""
