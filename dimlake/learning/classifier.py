"""Binary classifier training and scoring."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    output_col: str,
) -> DataFrame:
    """Fit on the boolean ``label`` in ``train_df`` and add the predicted probability to ``df``.

    Features must be finite and non-null. If the training set is empty or has only one class, no
    model is fitted: every row gets the smoothed base rate and a warning is logged.
    """
    n_rows, n_positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if n_positives in (0, n_rows):
        logger.warning(
            "%s is a constant: %d of %d training rows are true",
            output_col,
            n_positives,
            n_rows,
        )
        return df.withColumn(output_col, F.lit((n_positives + 1) / (n_rows + 2)))

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    examples = assembler.transform(train_df).select(
        "features", F.col("label").cast("double")
    )
    scored = estimator.fit(examples).transform(assembler.transform(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
