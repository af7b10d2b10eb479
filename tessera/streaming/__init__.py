"""Structured Streaming and incremental jobs: landing-folder ingest, monthly means, feed routing,
correlation refresh, event-time month-end prices, and partition upserts into stored tables."""
