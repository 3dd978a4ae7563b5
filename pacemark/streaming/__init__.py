"""Structured Streaming jobs.

Each job is a class that can be started on live feeds. A companion function replays the tables in
``source`` through the job in several batches, restarting it after each, and returns the job's
final stored output.
"""
