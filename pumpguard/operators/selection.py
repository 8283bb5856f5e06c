"""Order models by what each adds to the average of those chosen before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.operators import metrics as mt


def selection_path(scores: DataFrame, models: Sequence[str], threshold: float) -> list[tuple[str, float | None, float | None]]:
    """(model, micro-F1, AUC) in the order of choice; both figures are those of the average with the model in it.

    ``scores`` has a ``label`` and a column for each of ``models``, and is read twice in each step, so it should be a stored table.
    Each step adds the model that gives the most right labels, then the highest AUC, then the first one of ``models``.
    """
    rows, left, path = scores.count(), list(models), []
    total = F.lit(0.0)
    while left:
        mean = {m: F.round((total + F.col(m)) / (len(path) + 1), 9) for m in left}
        right = scores.agg(*[mt.correct_count(F.col("label"), mean[m], threshold).alias(m) for m in left]).first()
        tied = [m for m in left if right[m] == max(right)]
        pairs = scores.select("label", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), mean[m].alias("prob")) for m in tied])))
        # One row for each tied model.
        areas = {r["model"]: r["auc"] for r in mt.auc(pairs, ["model"]).collect()}
        best = max(tied, key=lambda m: areas.get(m) or 0.0)
        path.append((best, right[best] / rows if rows else None, areas.get(best)))
        total = total + F.col(best)
        left.remove(best)
    return path
