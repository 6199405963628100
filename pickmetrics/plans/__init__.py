"""Batch jobs that read the sources, update the history store and export reports.

Rerunning an interrupted job produces the same history and reports as an uninterrupted run.
"""
