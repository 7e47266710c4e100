"""Batch inference: call a caller-supplied model on batches of rows, one result per row.

The model runs on the executors inside ``mapInPandas``: each Arrow batch is
cut into requests of ``batch_size`` rows sent as ``[[row_index, input], ...]``
and the model returns one result per row index.  A failing request marks its
rows with the error instead of failing the job; rows the model skipped get a
"missing result" error.  The row key is carried through, so results join
back to their source rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def batch_inference(df: DataFrame, key: str, input_col: str, model: Callable[[list], dict], batch_size: int = 64,
                    result_type=StringType()) -> DataFrame:
    """Results of ``model`` for every row: columns ``key``, ``result`` and ``error``."""
    key_type = df.schema[key].dataType
    schema = StructType([StructField(key, key_type), StructField("result", result_type), StructField("error", StringType())])

    def run(batches):
        import pandas as pd

        for pdf in batches:
            keys = pdf[key].tolist()
            inputs = pdf[input_col].tolist()
            results, errors = [None] * len(keys), [None] * len(keys)
            for start in range(0, len(keys), batch_size):
                idx = list(range(start, min(start + batch_size, len(keys))))
                try:
                    answer = model([[i, inputs[i]] for i in idx])
                    for i in idx:
                        if i in answer:
                            results[i] = answer[i]
                        else:
                            errors[i] = "missing result"
                except Exception as exc:
                    for i in idx:
                        errors[i] = f"{type(exc).__name__}: {exc}"
            yield pd.DataFrame({key: keys, "result": results, "error": errors})

    return df.select(key, input_col).mapInPandas(run, schema)
