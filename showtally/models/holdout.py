"""Holdout evaluation using a deterministic 80/20 train/test split."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from showtally.sources.published import publish

_FOLDS = 5

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """A model's predictions and a single row of evaluation metrics on the holdout set."""

    predictions: DataFrame
    evaluation: DataFrame

    def reported(self, output: str | None, name: str) -> DataFrame:
        """Publish the evaluation as ``<output>/<name>``, log it, and return the predictions."""
        log.info(
            "%s: %s", name, publish(self.evaluation, output, name).first().asDict()
        )
        return self.predictions


def is_held_out(id_column: str) -> Column:
    """Return whether an example is in the test set, using only its id for reproducibility."""
    return col(id_column) % _FOLDS == 0
