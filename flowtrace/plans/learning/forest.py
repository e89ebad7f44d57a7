"""Random forest training shared by the payment and typology classifiers."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from flowtrace.operators.materialise import checkpointed
from flowtrace.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)

_SEED = 17
# Training uses a few hundred bytes of memory per example, many times its size on disk.
EXAMPLES_PER_TASK = 200_000


def train_forest(
    examples: DataFrame,
    feature_columns: Sequence[str],
    class_count: int,
    path: str,
    preprocessing_stages: Sequence[Transformer] = (),
    **hyperparameters: int | str,
) -> PipelineModel | None:
    """Fit a random forest to predict ``label`` and save it at ``path``. Return None if there are no examples.

    All trees are trained together, with one pass over the data per level. The partition count
    scales with the number of examples, so memory per task does not grow with the input.
    """
    num_partitions = math.ceil(examples.count() / EXAMPLES_PER_TASK)
    if not num_partitions:
        logger.warning("there is nothing to train on, so no model is saved at %s", path)
        return None
    if num_partitions > 1:
        # A checkpoint preserves the partitioning; a Parquet scan would coalesce the files by size into a few tasks.
        parallelism = examples.sparkSession.sparkContext.defaultParallelism
        examples = checkpointed(examples.repartition(max(num_partitions, parallelism)))
    # Setting the class count in the label metadata saves a pass, and works even if some classes have no examples.
    training_data = examples.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": class_count}}
    )
    stages = [
        *preprocessing_stages,
        VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
        RandomForestClassifier(seed=_SEED, **hyperparameters),
    ]
    model = Pipeline(stages=stages).fit(training_data)
    HadoopFileSystem(examples.sparkSession).replace_folder(path, model.save)
    # Reload the model: a freshly fitted one references its training summary and session, which cannot be sent to executors.
    return PipelineModel.load(path)
