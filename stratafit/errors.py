"""Exceptions that callers may want to handle separately."""


class InvalidInputError(ValueError):
    """Raised when the input is empty, has the wrong schema, or fails a strict read."""


class DivergenceError(ArithmeticError):
    """Raised when training yields non-finite factors, usually from too high a learning rate."""
