"""Batch jobs: each reads the input tables, writes its outputs and returns its result rows.

Every job takes ``(spark, source_dir)`` plus an optional ``output_root``; the
outputs of one input folder live under their own subfolder of the output root.
"""
