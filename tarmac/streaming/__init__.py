"""Structured Streaming versions of landing, quarantine, staging, the rate gate, marts and run replay."""
