"""Batch jobs. Each module has one entry point, ``run``, that reads, computes and publishes."""
