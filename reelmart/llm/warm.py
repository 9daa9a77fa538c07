"""One model per Python worker that outlives a task, so that later tasks find its remembered words."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Model = TypeVar("Model")
_kept: dict[Hashable, object] = {}


def reused(key: Hashable, make: Callable[[], Model]) -> Model:
    """The model of ``key``, made if the worker does not have it.

    Only the latest model is kept: a worker that goes on to another one, or
    to a stage that calls :func:`release`, gives the memory back.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Let go of the model of an earlier stage."""
    _kept.clear()
