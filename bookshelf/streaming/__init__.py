"""Structured Streaming versions of the ingest, upsert and monitoring jobs."""

from bookshelf.streaming.jobs import (
    StreamRun, author_enrichment, catalogue_log, hourly_status_counts, live_scores, patch_upsert,
    request_log_dedup, review_ingest, score_shift_alerts,
)

__all__ = ["StreamRun", "author_enrichment", "catalogue_log", "hourly_status_counts", "live_scores",
           "patch_upsert", "request_log_dedup", "review_ingest", "score_shift_alerts"]
