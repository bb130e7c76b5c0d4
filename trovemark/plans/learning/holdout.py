"""Deterministic split of items into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
HOLDOUT = "holdout"


def item_set(label: Column, unlabelled_split: str) -> Column:
    """Assign rows to ``train`` or ``holdout``, or to ``unlabelled_split`` if ``label`` is null.

    About 25% of items are held out based on a hash of ``item_id``, so no item appears in both
    sets and the split is stable across runs.
    """
    is_holdout = F.substring(F.md5("item_id"), 1, 1).isin("0", "1", "2", "3")
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(is_holdout, HOLDOUT)
        .otherwise(TRAIN)
    )
