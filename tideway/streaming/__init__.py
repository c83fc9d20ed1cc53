"""Structured Streaming forms of the jobs: file-stream sources, idempotent
micro-batch sinks and runs that resume from their checkpoints."""
