"""Exceptions shared across the library."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
