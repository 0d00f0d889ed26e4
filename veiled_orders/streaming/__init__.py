"""Structured Streaming versions of the de-identification and report jobs.

Every query keeps its progress in a checkpoint folder, so after a stop it resumes from the last
committed micro-batch and each input row is counted exactly once.
"""
