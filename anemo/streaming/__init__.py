"""Structured Streaming jobs: continuous loads, publishing, state and running counts.

Every job records progress in its own checkpoint folder and writes each
micro-batch so that a replayed batch replaces, rather than repeats, its output.
"""
