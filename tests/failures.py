"""Fault injection for failing a job at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def stopped_at(owner, name: str, call: int = 1):
    """Simulate a crash on call number ``call`` to ``owner.<name>`` and assert that the block fails with it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
