"""Defaults and bounds for report parameters."""

SPEEDING_KMH = 80.0
HIGH_RPM = 3500.0

EVENT_LIMIT = 200
MAX_EVENT_LIMIT = 1000

TIMELINE_LIMIT = 500
MAX_TIMELINE_LIMIT = 5000

PAGE_ROWS = 500
MAX_PAGE_ROWS = 100_000


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` if the threshold is negative or NaN."""
    if not threshold >= 0:
        raise ValueError(f"threshold must be at least 0, got {threshold}")


def validate_limit(limit: int, maximum: int) -> None:
    """Raise ``ValueError`` unless the row limit is between 1 and ``maximum``, inclusive."""
    if not 1 <= limit <= maximum:
        raise ValueError(f"limit must lie between 1 and {maximum}, got {limit}")
