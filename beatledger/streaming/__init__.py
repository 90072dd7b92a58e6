"""Structured Streaming jobs that incrementally update tables as files of reports or updates arrive.

Reports can be entered and corrected years late, so no job uses a watermark: late rows are never dropped,
and results are independent of batch size, arrival order and restarts. Rerunning a job with the same
``output_dir`` resumes from its checkpoint and processes any new files.
"""
