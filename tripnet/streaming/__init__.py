"""Structured Streaming: spool folder intake, landing and running counts."""
