"""Kernels for the few steps that SQL cannot express. Each runs inside a task on a bounded chunk of data."""
