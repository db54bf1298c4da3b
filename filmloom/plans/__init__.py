"""Batch jobs for cleaning, reconciling, profiling and loading the film sources."""
