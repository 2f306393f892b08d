"""Structured Streaming jobs.

Each job processes all available data and stops. When restarted with the same store, it resumes from its checkpoint.
"""
