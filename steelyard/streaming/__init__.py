"""Event-log jobs in batch form and as Structured Streaming queries.

Each job has a batch form over the whole log, which defines its result, and
a streaming form that keeps the same result up to date as the log grows,
surviving restarts through its checkpoint.
"""
