"""Specification of an observation table: its key, bounded features, label and categorical columns."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Feature:
    """A numeric model input with inclusive bounds. ``spelling`` is its external name, if different from ``name``."""

    name: str
    low: float = -math.inf
    high: float = math.inf
    spelling: str | None = None

    @property
    def request_name(self) -> str:
        return self.spelling or self.name

    @property
    def header_name(self) -> str:
        return self.request_name.replace("_", " ")


@dataclass(frozen=True)
class FeatureSpec:
    """The column roles of a table. Operators take a spec so that they are not tied to one schema."""

    key: str
    features: tuple[Feature, ...]
    label: str
    categoricals: tuple[str, ...] = ()

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def measures(self) -> list[str]:
        """The numeric columns: the features, then the label."""
        return [*self.feature_names, self.label]

    @property
    def content(self) -> list[str]:
        """The numeric and categorical columns, excluding the key and storage metadata."""
        return [*self.measures, *self.categoricals]

    @property
    def header_names(self) -> dict[str, str]:
        """A mapping from each numeric column to its header name in delimited files."""
        return {feature.name: feature.header_name for feature in self.features} | {
            self.label: self.label
        }


# Lab measurements used to predict the quality score, with their plausible ranges.
LAB = FeatureSpec(
    key="sample_id",
    features=(
        Feature("fixed_acidity", 0, 20),
        Feature("volatile_acidity", 0, 2),
        Feature("citric_acid", 0, 2),
        Feature("residual_sugar", 0, 20),
        Feature("chlorides", 0, 1),
        Feature("free_sulfur_dioxide", 0, 100),
        Feature("total_sulfur_dioxide", 0, 400),
        Feature("density", 0.98, 1.01),
        Feature("ph", 2.5, 4.5, spelling="pH"),
        Feature("sulphates", 0, 2.5),
        Feature("alcohol", 8, 15),
    ),
    label="quality",
    categoricals=("site", "organic"),
)

# Name and version of the dataset used to train default models and as the reference for drift detection.
BASELINE = ("core", "v1.0")

SEED = 123
TEST_SHARE = 0.2

# Export timestamp of the tables, and the default reference time for lookback windows.
AS_OF = "2025-03-01 00:00:00"
