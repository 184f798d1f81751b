"""Structured Streaming versions of the incremental jobs. Each keeps its progress in a checkpoint folder, so a stopped
query resumes where it left off without losing or repeating input."""
