"""Exceptions for errors that the caller can fix by changing the input or configuration."""


class ShelfscopeError(Exception):
    """Base class for this package's exceptions."""


class UnsupportedFormatError(ShelfscopeError, ValueError):
    """Raised when a file extension does not match a supported format."""


class MissingColumnError(ShelfscopeError, ValueError):
    """Raised when a table is missing a required column."""


class StorageError(ShelfscopeError, RuntimeError):
    """Raised when no safe write location is available."""
