"""Run Python functions on text columns inside Spark tasks, in batches bounded by byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldlore.sources.tasks import MAX_CHUNK_BYTES, pickle_module_by_value


class WorkerLocal:
    """An object built once per Python worker from broadcast arguments and reused across tasks.

    Useful for helpers that warm up, such as caches. Results must not depend on accumulated state.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def slice_by_bytes(
    texts: pa.Array, chunk_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``chunk_bytes`` each, without splitting any text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column, batch_fn: Callable[[list], Sequence], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF, mapping a list of texts to one ``return_type`` each."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type)
            for chunk in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(apply, return_type)(text)


pickle_module_by_value(__name__)
