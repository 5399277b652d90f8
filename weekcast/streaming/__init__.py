"""Incremental maintenance of weekly tables from landed bars (batch upserts and Structured Streaming)."""
