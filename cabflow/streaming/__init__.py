"""Structured Streaming sources, sinks and stateful trip queries."""
