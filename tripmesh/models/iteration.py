"""Shared utilities for iterative models."""

from collections.abc import Iterator


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit. Models never return a partially converged result."""


def bounded_iterations(solver_name: str, max_iterations: int) -> Iterator[int]:
    """Yield iteration numbers, raising `ConvergenceError` if the caller does not exit the loop within the limit."""
    yield from range(max_iterations)
    raise ConvergenceError(f"{solver_name} did not converge in {max_iterations} passes")
