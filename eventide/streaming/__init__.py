"""Structured Streaming forms of the jobs.

Every job follows a stream of feed files, keeps its position and state in a
checkpoint under the session's checkpoint root, and writes through an idempotent
sink, so a stopped or failed query resumes without losing or repeating rows.
"""
