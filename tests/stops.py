"""Fault injection that simulates a process crash at a chosen manifest publish."""

from itertools import repeat

import pytest

from fleetlake.storage.files import HadoopFileSystem

_original_publish_text = HadoopFileSystem.publish_text
# Maps each store root to an iterator of actions, one per upcoming publish call.
_scripts = {}


def publish_or_stop(files, path, text):
    """Replace ``HadoopFileSystem.publish_text`` in tests, optionally failing before or after the write."""
    action = next(_scripts.get(path.partition("/_manifests/")[0], iter(())), "go on")
    if action == "go on":
        return _original_publish_text(files, path, text)
    if action == "stop after":
        _original_publish_text(files, path, text)
    raise RuntimeError("stopped by the test")
