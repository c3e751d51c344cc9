"""Structured Streaming jobs that update stored tables as files arrive in an input table.

Each job processes the available data, stops, and returns its stored result. Rerunning with the same
``output_dir`` resumes from the checkpoint, even after a failure. Set ``every`` to a trigger interval, such as
``"1 minute"``, to keep the job running. Late data is never dropped, so there are no watermarks.
"""
