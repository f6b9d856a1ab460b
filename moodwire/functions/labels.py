"""Class labels: numeric prediction to class name, class name to display tag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the numeric labels of the training data:
# 0 is Negative, 2 is Neutral, 4 is Positive.
NEGATIVE, NEUTRAL, POSITIVE = 0, 2, 4
CLASS_NAMES = {NEGATIVE: "Negative", NEUTRAL: "Neutral", POSITIVE: "Positive"}

# Display tag of a class: Positive is shown as "primary", every other value
# (Neutral, Negative, null) as "danger".
POSITIVE_TAG = "primary"
OTHER_TAG = "danger"


def decode_label(label: str | Column) -> Column:
    """Map a numeric label (int or double prediction) to its class name;
    any other value, null included, gives null."""
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for value, name in CLASS_NAMES.items():
        expr = (F.when(c == value, F.lit(name)) if expr is None
                else expr.when(c == value, F.lit(name)))
    return expr


def class_tag(class_name: str | Column) -> Column:
    """'primary' for exactly 'Positive', 'danger' for anything else."""
    c = F.col(class_name) if isinstance(class_name, str) else class_name
    return F.when(c.eqNullSafe(F.lit("Positive")), F.lit(POSITIVE_TAG)).otherwise(F.lit(OTHER_TAG))
