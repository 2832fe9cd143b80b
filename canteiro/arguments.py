"""Argument validators that fail fast on invalid settings."""

from __future__ import annotations

from collections.abc import Collection


def require_at_least(minimum: float, **settings: float) -> None:
    """Raise ``ValueError`` naming the first setting that is below ``minimum``."""
    for name, value in settings.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_one_of(choices: Collection[str], **settings: str) -> None:
    """Raise ``ValueError`` naming the first setting that is not among ``choices``."""
    for name, value in settings.items():
        if value not in choices:
            raise ValueError(
                f"{name} must be one of {', '.join(choices)}, got {value!r}"
            )
