"""Encodings of the feature table: device indicators, synthetic machine ids, folds, vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.functions.encoding import composite_key, double_text, int_text, one_hot
from pumpguard.operators.ranking import dense_ids, global_row_number
from pumpguard.presets import DEVICE_CODES, KEY, N_FOLDS, SENSORS
from pumpguard.session import materialize

MACHINE_PARTS = ("work_hours", "device_type", "low_switch", "forward_pump")


def machine_key(features: DataFrame, parts: Sequence[str] = MACHINE_PARTS) -> DataFrame:
    """Add ``machine_key``: the parts joined with '#', doubles in shortest form, missing as nan."""
    texts = [double_text(p) if dict(features.dtypes)[p] in ("double", "float") else int_text(p) for p in parts]
    return features.withColumn("machine_key", composite_key(texts))


def machine_ids(features: DataFrame, parts: Sequence[str] = MACHINE_PARTS) -> DataFrame:
    """Add ``machine_key`` and ``machine_id``, the key's 0-based rank among distinct keys.

    Ids are fitted over every row given (train and test together) and ordered by code
    point; the ranking is distributed (range partitions plus offsets).
    """
    # The keyed per-sample table feeds both the ranking and the join: materialise it once.
    keyed = materialize(machine_key(features, parts), "machine_keys")
    ids = dense_ids(keyed, "machine_key", "machine_id")
    return keyed.join(ids, "machine_key")


def with_indicators(features: DataFrame, col: str = "device_type", n_codes: int = len(DEVICE_CODES)) -> DataFrame:
    """Append ``{col}_0`` .. ``{col}_{n-1}``; the same columns whatever codes occur."""
    return features.select("*", *one_hot(col, n_codes, col))


def stratified_folds(samples: DataFrame, seeds: Sequence[int], n_folds: int = N_FOLDS,
                     key: str = KEY, label: str = "label") -> DataFrame:
    """Assign each (seed, sample) a fold 1..k, keeping class proportions.

    Within each seed and class, samples are ordered by md5(seed ':' key) and dealt out
    round-robin, so fold sizes differ by at most one and the assignment depends only on
    the seed and the key. Ranking uses range partitions rather than a window over the
    whole class.
    """
    # Each sample is repeated once per seed of the (short, fixed) seed list.
    per_seed = samples.select(key, label).withColumn(
        "split_seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
    hashed = per_seed.withColumn("_h", F.md5(F.concat(F.col("split_seed").cast("string"), F.lit(":"), F.col(key))))
    ranked = global_row_number(hashed, ["_h", key], group_cols=["split_seed", label], out="_r")
    return ranked.select("split_seed", key, label, ((F.col("_r") - 1) % n_folds + 1).cast("int").alias("fold"))


def grouped_folds(samples: DataFrame, group: str, n_folds: int = N_FOLDS, key: str = KEY) -> DataFrame:
    """Assign each sample a fold 1..k so that all samples of a group share one.

    Groups are dealt out round-robin in descending order of size. Each fold's j-th group is then at least as large as any fold's next
    one, so the sizes of two folds differ by at most the largest group. Samples without a group form one of their own.
    """
    sizes = samples.groupBy(group).agg(F.count("*").alias("_size"))
    ranked = global_row_number(sizes.withColumn("_order", -F.col("_size")), ["_order", group], out="_r")
    dealt = ranked.select(F.col(group).alias("_group"), ((F.col("_r") - 1) % n_folds + 1).cast("int").alias("fold"))
    return samples.join(dealt, F.col(group).eqNullSafe(F.col("_group"))).select(key, "fold")


def feature_sets() -> dict[str, list[str]]:
    """Column order of the four preset feature sets."""
    per_sensor = [f"{st}_{s}" for s in SENSORS for st in ("min", "max", "nuni", "mean")]
    by_stat = [f"{st}_{s}" for st in ("min", "max", "nuni", "mean") for s in SENSORS]
    indicators = [f"device_type_{k}" for k in range(len(DEVICE_CODES))]
    base = ["work_hours", "num_samples", "device_type", *per_sensor, "low_switch", "reverse_pump"]
    with_id = ["work_hours", "num_samples", "low_switch", "reverse_pump", "machine_id", *by_stat, "device_type"]
    onehot = [c for c in base if c not in ("device_type", "reverse_pump")] + ["forward_pump", *indicators]
    onehot_id = [c for c in with_id if c != "device_type"] + indicators
    return {"base": base, "with_id": with_id, "onehot": onehot, "onehot_id": onehot_id}


def feature_array(cols: Sequence[str]):
    """The columns as one ARRAY<DOUBLE>, nulls kept."""
    return F.array(*[F.col(c).cast("double") for c in cols])
