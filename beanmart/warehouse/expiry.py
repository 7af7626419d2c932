"""Reclaim storage from table versions that later commits have replaced or dropped.

Readers stay pinned to the version they started with, so a superseded version must be retained for longer than the
longest read. Expiry is determined only from the commit log; untracked files are never touched.
"""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from beanmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

RETENTION = timedelta(days=7)


def expired_folders(
    warehouse: Warehouse, retention: timedelta = RETENTION
) -> list[str]:
    """List the version directories still in storage that were never current during the ``retention`` period."""
    if retention < timedelta(0):
        raise ValueError("the retention can't be negative")
    cutoff = time.time() - retention.total_seconds()
    latest_commit = warehouse.snapshot().number
    expired, retained = set(), set()
    for commit_number in range(1, latest_commit + 1):
        is_expired = (
            commit_number < latest_commit
            and warehouse.committed_at(commit_number + 1) <= cutoff
        )
        for version in warehouse.snapshot(commit_number).versions.values():
            (expired if is_expired else retained).update(version.folders)
    return [
        warehouse.root.path(folder)
        for folder in sorted(expired - retained)
        if warehouse.root.exists(folder)
    ]


def drop_expired(warehouse: Warehouse, retention: timedelta = RETENTION) -> list[str]:
    """Delete the expired directories created by this process and return the remaining expired ones.

    A path is never deleted just because a commit file lists it. The warehouse owner must clean up the rest.
    """
    remaining = [
        folder
        for folder in expired_folders(warehouse, retention)
        if not warehouse.remove_own(folder)
    ]
    if remaining:
        log.warning(
            "%d expired folders are from earlier processes; 'beanmart expired' lists them",
            len(remaining),
        )
    return remaining
