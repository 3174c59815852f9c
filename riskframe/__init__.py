"""Payment-fraud features, models, scoring, tuning and monitoring as Spark jobs."""

from riskframe.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
