"""Page labels from human reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.operators.ordering import last_rows


def latest_labels(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return ``(title, label, reviewed_at)`` with the latest non-null ``label_col`` value for each title."""
    labels = reviews.select(
        "title", col(label_col).alias("label"), "reviewed_at", "review_id"
    ).dropna()
    return last_rows(labels, ["reviewed_at", "review_id"], by=["title"]).drop(
        "review_id"
    )
