"""Helpers shared by the text operators: table reading, per-text Arrow
functions and a total order over documents without a single-task sort."""

import gc
from collections.abc import Callable, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_kept: dict[tuple, object] = {}


def kept[T](make: Callable[..., T], *given: Hashable) -> T:
    """``make(*given)``, kept by the worker process for its later tasks. It keeps one
    such object only: the former one is released before another is made, since a worker
    may go on to quite different work."""
    key = (make, *given)
    if key not in _kept:
        _kept.clear()
        gc.collect()
        _kept[key] = make(*given)
    return _kept[key]


def batch_function(prepare: Callable[[], Callable[[pa.Array], Sequence]], fields: str) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``fields`` (a DDL string).

    ``prepare`` runs once per task and returns the function that turns a batch
    of texts, given as UTF-8 bytes (empty for NULL), into one column of values
    per field. Only the text column travels to Python; a batch is released
    before the next one is read.
    """
    spark_type = _parse_datatype_string(fields)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        handle = prepare()
        for batch in batches:
            columns = [pa.array(values, field.type) for values, field in zip(handle(batch), arrow_type)]
            yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    udf = F.arrow_udf(run, spark_type)
    return lambda text: udf(F.coalesce(text.cast("binary"), F.lit(b"")))


def text_function(prepare: Callable[[], Callable[[bytes], tuple]], fields: str) -> Callable[[Column], Column]:
    """Like :func:`batch_function` for work that takes one text at a time:
    ``prepare`` returns a function from a text's bytes to the field values."""

    def prepare_batches():
        handle = prepare()
        return lambda batch: list(map(list, zip(*[handle(text.as_py()) for text in batch]))) or [[]] * width

    width = len(_parse_datatype_string(fields))
    return batch_function(prepare_batches, fields)


def ordered_ranges(docs: DataFrame, key: str, ranges: int) -> tuple[Column, list[int | None]]:
    """The number of the range of ``key`` that a row falls in, and the first key
    of each range. Ranges follow the order of ``key``, NULL first, and hold about
    equally many rows; there are at most ``ranges``.

    Only the first keys reach the driver.
    """
    at = [i / ranges for i in range(1, ranges)] or [0.5]
    least, missing, bounds = docs.agg(F.min(key), F.max(F.col(key).isNull()), F.percentile_approx(key, at, 10 * ranges)).head()
    inner = sorted(set(bounds or []) - ({least} if not missing else set())) if ranges > 1 else []

    def number(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(np.array(inner, np.int64), keys.fill_null(0).to_numpy(), "right")
        return pa.array(np.where(keys.is_null().to_numpy(zero_copy_only=False), 0, found), pa.int32())

    return F.arrow_udf(number, "int")(key), [None if missing else least, *inner]
