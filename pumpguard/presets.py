"""Constants of the piston-failure preset: device dictionary, sensors, runs and blend.

Every operator takes these values as parameters, so other fleets can pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Device model codes in dictionary order; the position is the numeric code (0 to 6).
DEVICE_CODES = ("ZV573", "ZVfd4", "ZVa9c", "ZV63d", "ZVa78", "ZVe44", "ZV252")

# Continuous sensors reduced by min, max, mean and distinct count, in feature order.
SENSORS = (
    "engine_rpm",
    "pump_rpm",
    "pump_pressure",
    "oil_temp",
    "flow_gear",
    "dist_pressure",
    "disp_current",
)

# Switch and pump-direction flags reduced by their first value.
FLAGS = ("low_switch", "high_switch", "forward_pump", "reverse_pump")

# Numeric reading columns where NaN means "missing".
NUMERIC_READINGS = ("work_hours",) + SENSORS

KEY = "sample_file"

# Thresholds: 0.5 inside boosting, 0.46 for reporting, 0.4588 for the submission.
TRAIN_THRESHOLD = 0.5
REPORT_THRESHOLD = 0.46
SUBMISSION_THRESHOLD = 0.4588

# Family blend weights of the final submission.
FAMILY_WEIGHTS = {"gbt": 0.45, "gbt_id": 0.15, "rf": 0.40}

# Positives wanted in the submission and the test size they were chosen for.
TARGET_POSITIVES = 23900
TARGET_TEST_SAMPLES = 52250


@dataclass(frozen=True)
class RunSpec:
    """One seeded k-fold training run of a model family."""

    family: str
    run: int
    model_seed: int
    split_seed: int
    params: dict = field(default_factory=dict)


_GBT_DEEP = {"max_depth": 6, "min_leaf_rows": 20, "min_gain": 1.0}
_GBT_SHALLOW = {"max_depth": 4, "min_leaf_rows": 50, "min_gain": 0.9}

# Boosting settings shared by all boosted runs.
GBT_COMMON = {
    "learning_rate": 0.03,
    "max_rounds": 5000,
    "patience": 100,
    "row_sampling": 0.8,
    "feature_sampling": 0.5,
    "max_bins": 255,
}

# (model seed, split seed) of each preset run.
GBT_RUNS = (
    RunSpec("gbt", 1, 1997, 8888, _GBT_DEEP),
    RunSpec("gbt", 2, 2019, 2333, _GBT_DEEP),
    RunSpec("gbt", 3, 2012, 6666, _GBT_DEEP),
    RunSpec("gbt", 4, 1234, 4321, _GBT_SHALLOW),
    RunSpec("gbt", 5, 987, 789, _GBT_SHALLOW),
    RunSpec("gbt", 6, 2015, 2012, _GBT_SHALLOW),
)
GBT_ID_RUNS = (
    RunSpec("gbt_id", 1, 1997, 8888, _GBT_DEEP),
    RunSpec("gbt_id", 2, 2019, 2333, _GBT_DEEP),
    RunSpec("gbt_id", 3, 2012, 1111, _GBT_DEEP),
    RunSpec("gbt_id", 4, 5678, 4321, _GBT_SHALLOW),
    RunSpec("gbt_id", 5, 987, 789, _GBT_SHALLOW),
    RunSpec("gbt_id", 6, 2015, 2012, _GBT_SHALLOW),
)
RF_RUNS = (
    RunSpec("rf", 1, 8888, 8888, {"num_trees": 250}),
    RunSpec("rf", 2, 2333, 1111, {"num_trees": 250}),
    RunSpec("rf", 3, 2017, 2018, {"num_trees": 250}),
)
PRESET_RUNS = GBT_RUNS + GBT_ID_RUNS + RF_RUNS

# Runs per family, used to check completeness before averaging.
FAMILY_RUNS = {
    "gbt": tuple(r.run for r in GBT_RUNS),
    "gbt_id": tuple(r.run for r in GBT_ID_RUNS),
    "rf": tuple(r.run for r in RF_RUNS),
}

# Split seeds of the preset runs, in order of first use.
SPLIT_SEEDS = tuple(dict.fromkeys(r.split_seed for r in PRESET_RUNS))

N_FOLDS = 5

# The value that a failing sensor reports.
GLITCH = 65535.0

# Depth-limited second boosting trainer; its scores are not part of the preset blend.
DEPTHWISE_FOLDS = 10
DEPTHWISE_RUN = RunSpec("gbt_depthwise", 1, 0, 8888, {
    "max_depth": 6, "learning_rate": 0.01, "max_rounds": 3000, "patience": 50, "min_leaf_rows": 1, "min_hessian": 1.0, "keep_best": False,
})

# Rows kept per split by the debug mode of the feature job.
DEBUG_ROWS = 200_000
