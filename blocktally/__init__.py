"""Apache Spark reports and analytics for a token ledger that rewards wireless hotspots."""

from blocktally.errors import LedgerError
from blocktally.ledger import Ledger, open_ledger
from blocktally.session import build_session

__all__ = ["Ledger", "LedgerError", "build_session", "open_ledger"]
