"""Fault injection to simulate a cluster failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

_MESSAGE = "stopped by the test"


@contextmanager
def stop_at(owner: object, step: str, after_it: bool = False) -> Iterator[None]:
    """Patch ``owner.step`` to raise and assert that the block fails with the injected error.

    If ``after_it`` is true, call the original implementation before raising.
    """
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after_it:
            original(*args, **kwargs)
        raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, step, inject_failure)
        yield
