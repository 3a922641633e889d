"""Live calls to the platform's REST web service, one Arrow batch per call group.

Requests are spread over tasks; each task posts its requests in turn over one
connection pool, with form parameters encoded as the service expects
(``wstoken``, ``wsfunction``, ``moodlewsrestformat=json`` plus the request's
own parameters), and returns one reply row per request.  Transport errors are
recorded in ``error`` rather than failing the task, so one bad call never
loses the batch; ``call_id`` is left NULL for the landing job to number.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from coursepulse.sources.crawl import REPLY_COLUMNS

# Python workers run this module's functions without importing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDPOINT = "/webservice/rest/server.php"

REPLY_SCHEMA = ("run_id bigint, course_id bigint, function string, "
                "params map<string,string>, level int, call_id bigint, body string, "
                "error string, fetched_at timestamp")


def form_body(function: str, params: dict[str, str], token: str) -> bytes:
    """The POST body of one call."""
    fields = dict(params)
    fields.update({"wstoken": token, "moodlewsrestformat": "json", "wsfunction": function})
    return urllib.parse.urlencode(fields).encode("utf-8")


def call_web_service(requests: DataFrame, base_url: str, token: str,
                     timeout_s: float = 60.0) -> DataFrame:
    """Answer ``requests`` by calling the service at ``base_url``."""
    url = base_url.rstrip("/") + ENDPOINT

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, errors, times = [], [], []
            for function, params in zip(batch["function"], batch["params"]):
                data = form_body(function, dict(params or {}), token)
                try:
                    with urllib.request.urlopen(url, data=data, timeout=timeout_s) as reply:
                        bodies.append(reply.read().decode("utf-8", errors="replace"))
                        errors.append(None)
                except (urllib.error.URLError, TimeoutError, OSError) as exc:
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                times.append(dt.datetime.now(dt.timezone.utc))
            out = batch.assign(call_id=pd.array([None] * len(batch), dtype="Int64"),
                               body=bodies, error=errors, fetched_at=times)
            yield out[REPLY_COLUMNS]

    return requests.select("run_id", "course_id", "function", "params", "level").mapInPandas(
        call, REPLY_SCHEMA)
