"""Structured Streaming jobs.

Each job stores its checkpoint and output in one folder. When restarted with the same folder, it
resumes from the checkpoint without losing or duplicating output. Results depend on event time,
never on micro-batch boundaries. As in `tillflow.plans`, functions that take ``(spark, data_dir)``
run a job over the tables in a data folder.
"""
