"""Streaming jobs that incrementally update stored tables as new files arrive.

Each run processes the files added since the previous run and returns the updated table. The stream's
checkpoint is stored under ``output``, so passing the same location again resumes the job.
``files_per_batch`` limits the size of a micro-batch.
"""
