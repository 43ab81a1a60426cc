"""Quality control, delivery reports and transfer planning for a sequencing lab, on Spark."""

from lanewise.session import build_session
from lanewise.sources.catalog import Catalog

__all__ = ["Catalog", "build_session"]
