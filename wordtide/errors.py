"""Exceptions for errors that the caller can correct."""


class RequestError(ValueError):
    """Raised when a request is invalid or unsupported."""


class FieldError(ValueError):
    """Raised when field descriptions are malformed or incompatible with the corpus."""


class StoreError(RuntimeError):
    """Raised when a store is missing a table or was modified concurrently by another job."""
