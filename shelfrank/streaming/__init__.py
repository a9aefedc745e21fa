"""Structured Streaming jobs over incoming exports and the shelf change feed.

Each job processes all available data, `files_per_batch` files per micro-batch, and returns its
output table. Rerunning with the same `output_dir` resumes from the checkpoint. With a trigger
`interval` such as "1 minute", the job runs indefinitely instead.
"""
