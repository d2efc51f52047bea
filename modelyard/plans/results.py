"""What a training job gives when there is nothing to train on."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from modelyard.models.recipe import NoTrainingRowsError
from modelyard.workspace import create_local_df

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def empty_without_training_rows(schema: str) -> Callable[[Job], Job]:
    """Let a job that finds no usable rows warn and give an empty result of ``schema``.

    The job has recorded no run and registered no model by then, so earlier models stay in use.
    """

    def decorate(job: Job) -> Job:
        @wraps(job)
        def guarded(
            spark: SparkSession, *arguments: object, **options: object
        ) -> DataFrame:
            try:
                return job(spark, *arguments, **options)
            except NoTrainingRowsError as reason:
                logger.warning("%s trained no model: %s", job.__name__, reason)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate
