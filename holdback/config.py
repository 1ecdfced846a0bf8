"""Configuration for the features, the model and the collateral policy."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

DEFAULT_CUTOFF = datetime(2024, 1, 1)
DEFAULT_REFERENCE_DATE = datetime(2024, 12, 1)


class TrailingWindow(NamedTuple):
    """A window of ``days`` days whose features are named ``last_<label>_days_*``."""

    label: int
    days: int


@dataclass(frozen=True)
class FeatureWindows:
    """Lookback periods for the windowed features. Saved with the model so that scoring uses the same windows.

    In the standard feature set the window labelled 7 spans 30 days. In ``TRUE_WINDOWS`` it spans 7 days.
    """

    recent_days: int = 90
    trailing: tuple[TrailingWindow, ...] = (
        TrailingWindow(30, 30),
        TrailingWindow(90, 90),
        TrailingWindow(120, 120),
        TrailingWindow(7, 30),
    )

    def __post_init__(self) -> None:
        if len({window.label for window in self.trailing}) < len(self.trailing):
            raise ValueError(
                f"trailing windows need distinct labels, got {self.trailing}"
            )


STANDARD_WINDOWS = FeatureWindows()
TRUE_WINDOWS = FeatureWindows(
    trailing=tuple(TrailingWindow(days, days) for days in (30, 90, 120, 7))
)
BASIC_WINDOWS = FeatureWindows(trailing=())


@dataclass(frozen=True)
class TrainingPeriod:
    """Features use payments before ``cutoff``; labels use payments from ``cutoff`` until ``label_end``, if set.

    Recency and the ``recent_*`` features are measured from ``reference_date``. The default is eleven
    months after the cutoff, which leaves ``recent_*`` empty. ``as_of`` measures them at the cutoff.
    """

    cutoff: datetime = DEFAULT_CUTOFF
    reference_date: datetime = DEFAULT_REFERENCE_DATE
    label_end: datetime | None = None

    def __post_init__(self) -> None:
        if self.label_end is not None and self.label_end <= self.cutoff:
            raise ValueError(
                f"label_end {self.label_end} must lie after the cutoff {self.cutoff}"
            )

    @classmethod
    def as_of(
        cls, cutoff: datetime, label_end: datetime | None = None
    ) -> TrainingPeriod:
        """Create a period whose reference date is the cutoff, which avoids training-serving skew."""
        return cls(cutoff, cutoff, label_end)


STANDARD_PERIOD = TrainingPeriod()


@dataclass(frozen=True)
class ModelSettings:
    """Holdout split settings and hyperparameters for the gradient-boosted trees.

    The positive class weight is ``damping * negatives / positives``. ``bins`` is the number of candidate split
    points per feature. MLlib does not regularize the values of small leaves, so ``min_leaf_rows`` prevents
    overfitting to individual vendors. It counts distinct training rows and does not scale with dataset size.
    """

    trees: int = 100
    depth: int = 5
    rate: float = 0.1
    subsample: float = 1.0
    damping: float = 0.8
    test_size: float = 0.2
    seed: int = 42
    bins: int = 256
    min_leaf_rows: int = 20


STANDARD_MODEL = ModelSettings()


@dataclass(frozen=True)
class CollateralPolicy:
    """Parameters that map refund risk to the fraction of payment volume held as collateral.

    Below ``threshold`` the fraction is flat: ``threshold * flat_factor``. At or above it, the risk is blended
    with the historical refund rate, its weight rising from ``weight_min`` to ``weight_max``, and the result
    is clipped to [``floor``, ``cap``]. Both cases are rounded to a multiple of ``step``. A vendor with fewer
    than ``min_transactions`` transactions falls back to its peer group's historical rate.
    """

    threshold: float = 0.4
    weight_min: float = 0.3
    weight_max: float = 0.9
    min_transactions: int = 5
    flat_factor: float = 0.2
    floor: float = 0.05
    cap: float = 0.5
    step: float = 0.05

    def __post_init__(self) -> None:
        for name in ("threshold", "weight_min", "weight_max"):
            if getattr(self, name) is None:
                raise ValueError(f"{name} is missing")
        if not 0 <= self.threshold < 1:
            raise ValueError(f"threshold must lie in [0, 1), got {self.threshold}")
        if not (0 <= self.weight_min <= 1 and 0 <= self.weight_max <= 1):
            raise ValueError(
                f"weights must lie in [0, 1], got {self.weight_min} and {self.weight_max}"
            )
        if not (self.step > 0 and self.floor <= self.cap):
            raise ValueError("step must be positive and floor must not exceed cap")


STANDARD_POLICY = CollateralPolicy()
