"""Exception and helper for blocking data quality checks."""


class CheckFailed(RuntimeError):
    """Raised when a blocking check fails, stopping the job before it publishes its output."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailed` with ``message`` unless ``condition`` is true."""
    if not condition:
        raise CheckFailed(message)
