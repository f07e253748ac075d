"""Structured Streaming forms of the jobs: topic in, incremental result out."""
