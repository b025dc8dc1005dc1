"""Structured Streaming jobs: word counts on line streams, landing, status tables, relabelling
and progress ingestion. Every sink is idempotent per micro-batch (epoch), so a restart from the
checkpoint neither loses nor repeats output."""
