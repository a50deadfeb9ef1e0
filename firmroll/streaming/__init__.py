"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job module provides ``start``, which starts and returns the streaming query, and ``read``,
which returns the stored result at any time. Its job function processes all available data and then
stops; rerunning it with the same ``output_dir`` resumes from the checkpoint. Results are independent
of batch size, arrival order and restarts, and late data is never dropped.
"""
