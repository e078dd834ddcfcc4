"""Writers: export folders, append-only ledgers and quarantine reports."""

from cohortcast.sinks.exports import (
    publish_audience_rows,
    publish_stage_lists,
    read_audience_rows,
    read_stage_lists,
)
from cohortcast.sinks.folder import ExportFolder
from cohortcast.sinks.ledger import Ledger

__all__ = [
    "ExportFolder",
    "Ledger",
    "publish_audience_rows",
    "publish_stage_lists",
    "read_audience_rows",
    "read_stage_lists",
]
