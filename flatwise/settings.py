"""Settings for cleaning jobs, model training and end-to-end study runs."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from flatwise.vocabulary import DISTRICT_ALIASES, UNIT_FACTORS

RANDOM_FOREST = "RandomForest"
BOOSTED_TREES = "BoostedTrees"
SVR = "SVR"
ENSEMBLE = "Voting_Ensemble"

# Default limit on the number of indicator columns created by one-hot encoding.
MAX_LEVELS = 10_000

# Candidate values for each hyperparameter, keyed by model family.
SearchSpaces = Mapping[str, Mapping[str, Sequence[Any]]]

FULL_SEARCH_SPACES: SearchSpaces = {
    RANDOM_FOREST: {
        "trees": (200, 300, 500),
        "depth": (10, 15, 20),
        "min_split": (5, 10, 15),
        "min_leaf": (4, 8, 12),
        "features": ("sqrt", "log2"),
    },
    BOOSTED_TREES: {
        "rounds": (500, 1000, 1500),
        "depth": (3, 5, 6),
        "rate": (0.01, 0.02),
        "row_share": (0.6, 0.7),
        "column_share": (0.6, 0.7),
        "l1": (0.1, 1.0, 10.0),
        "l2": (0.1, 1.0, 10.0),
    },
    SVR: {"c": (0.01, 0.1, 1.0), "epsilon": (0.01, 0.1)},
}

# For models of the untransformed (non-log) price on the reconciled matrix. Depth None is unlimited.
RECONCILED_SEARCH_SPACES: SearchSpaces = {
    RANDOM_FOREST: {
        "trees": (100, 150),
        "depth": (10, 20, None),
        "min_split": (2, 5),
        "min_leaf": (1,),
        "features": ("all",),
    },
    BOOSTED_TREES: {"rounds": (200,), "depth": (3, 4, 5), "rate": (0.05, 0.1)},
    SVR: {"c": (0.1, 1.0, 10.0), "epsilon": (0.01, 0.1)},
}

# The best hyperparameters found by the full search on real listings.
TUNED_PARAMS: Mapping[str, Mapping[str, Any]] = {
    RANDOM_FOREST: {
        "trees": 300,
        "depth": 20,
        "min_split": 5,
        "min_leaf": 4,
        "features": "sqrt",
    },
    BOOSTED_TREES: {
        "rounds": 1500,
        "depth": 6,
        "rate": 0.02,
        "row_share": 0.7,
        "column_share": 0.7,
        "l1": 0.1,
        "l2": 10.0,
    },
    SVR: {"c": 0.01, "epsilon": 0.1},
}


@dataclass(frozen=True)
class CleaningRules:
    """Rules for parsing raw text and filtering out implausible listings."""

    district_rule: str = "dictionary"
    district_aliases: Mapping[str, str] = field(default_factory=DISTRICT_ALIASES.copy)
    unit_factors: Mapping[str, float] = field(default_factory=UNIT_FACTORS.copy)
    min_area: float = 30.0
    max_area: float = 110.0
    outlier_threshold: float = 1.5
    drop_reposts: bool = False


@dataclass(frozen=True)
class TrainingSettings:
    """The train/test split and the hyperparameter search budget for each model family."""

    spaces: SearchSpaces = field(default_factory=lambda: FULL_SEARCH_SPACES)
    candidates: int = 20
    folds: int = 5
    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.candidates < 1 or self.folds < 2 or not 0 < self.test_share < 1:
            raise ValueError(
                "Training needs a candidate, two folds and a test share inside (0, 1)"
            )


# Preset for exploring new data: full-size models, but fewer candidates and folds.
QUICK_TRAINING = TrainingSettings(candidates=2, folds=2)


@dataclass(frozen=True)
class StudySettings:
    """Configuration for one run of the price study."""

    input_path: str
    output_dir: str
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    max_levels: int = MAX_LEVELS

    @classmethod
    def from_file(cls, path: str) -> "StudySettings":
        """Load a JSON file whose keys match the dataclass fields. Unknown keys raise an error."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        cleaning = CleaningRules(**config.pop("cleaning", {}))
        training = TrainingSettings(**config.pop("training", {}))
        return cls(cleaning=cleaning, training=training, **config)
