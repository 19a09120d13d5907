"""Statistical models of survey ratings.

Predictive models hold out one in five surveys from training, split by id, so that their accuracy
can be evaluated on unseen data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out() -> Column:
    """Return whether a survey is in the holdout set, which is excluded from training but still scored."""
    return F.col("id") % 5 == 0
