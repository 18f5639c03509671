"""Fault injection for failing a job at a chosen method call."""

from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner, method, when=lambda *args: True):
    """Patch a method to raise when its arguments satisfy ``when``; assert that the block fails."""
    original = getattr(owner, method)

    def maybe_raise(*args, **kwargs):
        if when(*args[1:]):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, maybe_raise)
        yield
