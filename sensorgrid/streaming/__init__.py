"""Structured Streaming jobs that incrementally update tables as files arrive.

By default, a job processes all available files and stops. Rerunning it with the same `out_dir`
resumes from its checkpoint. Set the trigger interval `every`, e.g. '5 minutes', to keep it running.
"""
