"""Structured Streaming versions of the load and of the running report tables.

Each stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off: files already committed are not read again and
nothing is counted twice.
"""
