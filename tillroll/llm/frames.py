"""Adding a result computed from whole texts to every row of a DataFrame."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.logistic import release_memory
from tillroll.llm.text import Texts, chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packed(model: object) -> bytes:
    """``model`` with the code of its class, so that executors need no installed copy of this package."""
    return cloudpickle.dumps(model)


def carried(df: DataFrame, model: object) -> Callable[[], object]:
    """Send ``model`` to the executors; tasks call the result to get it."""
    sent = df.sparkSession.sparkContext.broadcast(packed(model))
    return lambda: pickle.loads(sent.value)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_result(
    df: DataFrame,
    text: str,
    result: str,
    kind: str,
    compute: Callable[[], Callable[[Texts], pa.Array]],
) -> DataFrame:
    """Add column ``result`` of type ``kind`` (DDL), computed from the text column ``text``.

    ``compute`` is called once per task and returns the function that maps a run
    of texts to one value each.  All other columns pass through unchanged.
    """
    at = df.columns.index(text)
    schema = T.StructType([*df.schema.fields, T.StructField(result, T._parse_datatype_string(kind))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = compute()
        for batch in batches:
            for rows, texts in chunks(batch.column(at)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*part.columns, values(texts)], [*part.schema.names, result])
        # The worker process lives on after its task.
        values = None
        release_memory()

    return df.mapInArrow(run, schema)


def merged_runs(runs: Column) -> Column:
    """Overlapping and touching runs joined to longest ones, in order."""

    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(
            last["end"] >= run["start"],
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(done, F.array(run)))

    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return F.aggregate(F.array_sort(runs), empty, add)
