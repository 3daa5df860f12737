"""Pagination chains of a fetch: follow ``next_token`` from the first page.

Within one request, the first page has no pagination token and page B
follows page A when B's token equals A's ``meta.next_token``. Where several
pages could take a place, the smaller page_id continues the chain. Walking
a chain is sequential, so it runs per request in ``applyInPandas`` over four
narrow columns; a fetch's pages are a small group even for a busy handle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

CHAIN_SCHEMA = "request_id long, page_id long, position int, complete boolean"


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("page_id", kind="stable")
    by_token: dict = {}
    for pid, tok in zip(pdf["page_id"], pdf["pagination_token"]):
        key = None if tok is None or (isinstance(tok, float) and pd.isna(tok)) else tok
        by_token.setdefault(key, []).append(int(pid))
    nxt = {int(p): (None if t is None or (isinstance(t, float) and pd.isna(t)) else t)
           for p, t in zip(pdf["page_id"], pdf["next_token"])}
    position: dict[int, int] = {}
    current = by_token.get(None, [None])[0]
    complete = False
    step = 1
    while current is not None and current not in position:
        position[current] = step
        token = nxt[current]
        if token is None:
            complete = True
            break
        # Pages that lose their place to a smaller id are never taken up later.
        current = by_token.get(token, [None])[0]
        step += 1
    rid = int(pdf["request_id"].iloc[0])
    return pd.DataFrame(
        {
            "request_id": [rid] * len(pdf),
            "page_id": pdf["page_id"].astype("int64").values,
            "position": pd.array([position.get(int(p)) for p in pdf["page_id"]], dtype="Int32"),
            "complete": [complete] * len(pdf),
        }
    )


def page_chains(readable_pages: DataFrame) -> DataFrame:
    """Position of each readable page in its request's chain and whether it is complete.

    ``readable_pages`` needs request_id, page_id, pagination_token and
    next_token. Pages not reached from the first page get a null position.
    """
    narrow = readable_pages.select("request_id", "page_id", "pagination_token", "next_token")
    return narrow.groupBy("request_id").applyInPandas(_walk, CHAIN_SCHEMA)
