"""Subscription retention, churn and active-user analytics on Apache Spark."""

from holdfast.params import Params, Segment
from holdfast.session import get_session
from holdfast.sources.extract import Extract
from holdfast.warehouse import Warehouse

__all__ = ["Extract", "Params", "Segment", "Warehouse", "get_session"]
