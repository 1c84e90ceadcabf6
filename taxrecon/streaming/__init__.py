"""Incremental variants of the jobs: uploads are processed as files arrive.

Every query keeps its progress in a checkpoint folder under the cluster's
shared folder, so a stopped or failed query resumes where it stopped and
neither skips nor repeats a file.  Sinks are either Spark's exactly-once file
sink or a per-batch folder overwritten whole, so a replayed batch rewrites
its own output instead of adding to it.
"""
