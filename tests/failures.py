"""Fault injection helpers for interrupting a job at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class Stop(Exception):
    """A simulated job failure."""


@contextmanager
def stopping(
    owner: object,
    method: str,
    when: Callable[..., bool] = lambda *_, **__: True,
    afterwards: bool = False,
) -> Iterator[None]:
    """Patch a method to raise :class:`Stop` on calls matching ``when``. With ``afterwards``, run the original first."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stop(method)

    with patch.object(owner, method, inject_failure):
        yield
