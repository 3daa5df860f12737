"""The client path: fetch posts through a user-supplied search client.

A client is any object with ``search(query, start, end)`` that yields posts
as mappings with the fields of ``POST_FETCHED`` (``created_at`` a naive UTC
``datetime``), and optionally ``close()``. The caller passes a zero-argument
factory; it runs on the executor, once per task, so credentials are read
there (from the executor's environment or secret store) and never travel in
columns or Spark options.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ..functions.datetimes import as_of_text, window_start
from ..schemas import POST_FETCHED

# Arrow types of the fetched-post columns (Spark's TIMESTAMP_NTZ is a
# zone-less microsecond timestamp in Arrow).
_ARROW_TYPES = {"string": pa.string(), "integer": pa.int32(), "timestamp_ntz": pa.timestamp("us")}
_ARROW = pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType.typeName()]) for f in POST_FETCHED.fields])


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    cols = {name: [r.get(name) for r in rows] for name in _ARROW.names}
    return pa.RecordBatch.from_pydict(cols, schema=_ARROW)


def fetch_posts(
    requests: DataFrame,
    client_factory: Callable[[], object],
    as_of: str | _dt.datetime,
    days: int = 7,
    partitions: int | None = None,
    batch_rows: int = 5_000,
) -> DataFrame:
    """Search every request's ``query`` over ``[as_of - days, as_of)``.

    Requests are spread over ``partitions`` tasks (which also bounds how many
    searches run at once). Each task builds one client, searches each of its
    requests once, yields the answers in Arrow batches of at most
    ``batch_rows`` rows, and closes the client when the task ends. Answers
    keep the values the client returned; a client error fails the job.
    """
    start = _dt.datetime.fromisoformat(window_start(as_of, days))
    end = _dt.datetime.fromisoformat(as_of_text(as_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        try:
            buf: list[dict] = []
            for batch in batches:
                for query in batch.column("query").to_pylist():
                    for post in client.search(query, start, end):
                        buf.append(post)
                        if len(buf) >= batch_rows:
                            yield _to_batch(buf)
                            buf = []
            if buf:
                yield _to_batch(buf)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    reqs = requests.select("query")
    if partitions:
        reqs = reqs.repartition(partitions)
    return reqs.mapInArrow(run, POST_FETCHED)
