"""Structured Streaming versions of the incremental jobs.

Every streaming job reads its source as a file stream, keeps its state in a
checkpoint folder on shared storage, and writes each micro-batch through a
:class:`~pricewise.streaming.commit_log.CommitLog`, so that a batch replayed
after a failure is written once.  Jobs run with ``availableNow`` triggers:
each call processes what has arrived and stops; the next call resumes from the
checkpoint.
"""
