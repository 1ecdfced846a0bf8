"""Vendor refund risk and collateral sizing on Apache Spark."""

from holdback.config import (
    CollateralPolicy,
    FeatureWindows,
    ModelSettings,
    TrailingWindow,
    TrainingPeriod,
)

__all__ = [
    "CollateralPolicy",
    "FeatureWindows",
    "ModelSettings",
    "TrailingWindow",
    "TrainingPeriod",
]
