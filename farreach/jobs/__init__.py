"""Batch jobs that write their results to an output directory and resume from it when rerun."""
