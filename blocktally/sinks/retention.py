"""Find obsolete output. Deleting it is left to the storage owner."""

from __future__ import annotations

from blocktally.sinks.editions import Editions
from blocktally.sinks.tables import BatchTable
from blocktally.storage import STAGING_DIR, Folder


def find_obsolete_paths(job_dir: Folder) -> list[str]:
    """List a job's superseded versions and partitions and its orphaned staging output. The job must not be running."""
    obsolete_paths = Editions(job_dir).superseded_folders()
    obsolete_paths += [
        (job_dir / STAGING_DIR / name).path for name in (job_dir / STAGING_DIR).names()
    ]
    for name in job_dir.names():
        table = BatchTable.open(job_dir / name)
        if table is not None:
            obsolete_paths += table.superseded_folders()
    return obsolete_paths
