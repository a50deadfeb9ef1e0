"""Train/test split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Flag all rows of about 20% of companies as holdout, so no company leaks across the split."""
    return F.right("cnpj_basico", F.lit(1)).isin("0", "1")
