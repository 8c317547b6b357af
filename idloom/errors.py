"""Exceptions and warnings raised by jobs. None of them leaves a stored table partially updated."""


class LoadError(Exception):
    """A job cannot continue with the given input or settings."""


class NameLookupError(LoadError):
    """A configured name does not match exactly one stored name."""


class NothingToLoad(LoadError):
    """The feed is empty or produces no links, so a refresh would only delete the existing links."""


class LoadStopped(LoadError):
    """The load stopped after the requested step. Rerun it with the same run ID to complete it."""


class ConcurrentWriteError(LoadError):
    """Another job changed a stored table between this job's read and its commit."""


class LoadSkipped(UserWarning):
    """A job returned its result but had nothing to load, so the registry is unchanged."""
