"""Runnable plans: layers derived from a folder of input tables, the batch and
incremental jobs that store them, and one function per report."""
