"""Fetch URLs on the executors.

Each row of a URL table is requested once by the task that holds it (``mapInPandas``, so requests
run in parallel across the cluster and bodies never pass through the driver). Requests time out
instead of hanging, ``file://`` URLs are refused unless explicitly allowed (a URL table could
otherwise read the executors' own files), and only http(s) is requested otherwise.

Exactly one request per URL and run: with ``cache_dir`` (a folder shared by all executors, one per
run) every answer is stored there before the task returns, and a retried task reads the stored
answer instead of asking again. Timeouts and failures are kept for one call of ``fetch_urls`` only.
"""

from __future__ import annotations

import hashlib
import json
import socket
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from rosterflow.sources.shared_files import open_store, qualified, write_whole

FETCH_SCHEMA = "http_status int, ok boolean, body string, error string"

# An opener takes (url, timeout in seconds) and returns (status or None on timeout, body bytes or None).
Opener = Callable[[str, float], tuple]


def urllib_opener(url: str, timeout: float) -> tuple:
    """GET ``url`` with urllib: (status, body bytes); status None on timeout.

    ``timeout`` holds for the whole answer, not for each read, so an endpoint that sends a byte now and then
    can't hold its task.
    """
    end = time.monotonic() + timeout
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            parts = []
            while part := resp.read1(1 << 16):
                parts.append(part)
                if time.monotonic() > end:
                    return None, b""
            return getattr(resp, "status", 200) or 200, b"".join(parts)
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b""
    except (socket.timeout, TimeoutError):
        return None, b""
    except urllib.error.URLError as err:
        if isinstance(err.reason, (socket.timeout, TimeoutError)):
            return None, b""
        raise


def _cached_fetch(key: str, url: str, fetch: Callable[[], dict], cache_dir: str | None, attempt: str) -> dict:
    if cache_dir is None:
        return fetch()
    filesystem, root = open_store(cache_dir)
    name = hashlib.sha256(f"{key}\n{url}".encode()).hexdigest()
    # Timeouts and failures hold for this attempt only: a resumed run asks again.
    for known in (name, f"{attempt}-{name}"):
        if filesystem.get_file_info(f"{root.rstrip('/')}/{known}.json").type.name == "File":
            with filesystem.open_input_stream(f"{root.rstrip('/')}/{known}.json") as f:
                return json.loads(f.read().decode("utf-8"))
    result = fetch()
    name = name if result["http_status"] is not None else f"{attempt}-{name}"
    write_whole(f"{cache_dir.rstrip('/')}/{name}.json", json.dumps(result).encode("utf-8"))
    return result


def fetch_urls(urls: DataFrame, url_col: str = "url", key_cols: list[str] | None = None,
               timeout: float = 30.0, allow_file: bool = False, cache_dir: str | None = None,
               opener: Opener | None = None, max_concurrency: int = 8) -> DataFrame:
    """GET every URL of ``urls`` once; returns ``key_cols`` plus (http_status, ok, body, error).

    URLs are stripped of surrounding white space. ``http_status`` is null on a timeout; ``ok`` is
    a 2xx answer; ``body`` is the decoded answer when ``ok`` and null otherwise; ``error`` names a
    refused or failed request or an answer that isn't UTF-8. Each task keeps up to ``max_concurrency`` requests in flight, since
    fetching waits on the network rather than on the CPU.
    """
    from pyspark import cloudpickle

    # Ship this module's helpers with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(sys.modules[open_store.__module__])
    cache_dir = qualified(urls.sparkSession, cache_dir) if cache_dir else None
    attempt = uuid.uuid4().hex
    key_cols = key_cols or []
    get = opener or urllib_opener
    out_schema = ", ".join(f"`{c}` {t}" for c, t in urls.select(*key_cols).dtypes)
    out_schema = f"{out_schema}, {FETCH_SCHEMA}" if out_schema else FETCH_SCHEMA

    def one(key: str, raw_url) -> dict:
        url = (raw_url or "").strip()
        scheme = url.split("://", 1)[0].lower() if "://" in url else ""
        if scheme not in ("http", "https") and not (allow_file and scheme == "file"):
            return {"http_status": None, "ok": False, "body": None, "error": f"refused scheme '{scheme}'"}

        def fetch() -> dict:
            try:
                status, body = get(url, timeout)
            except Exception as err:
                return {"http_status": None, "ok": False, "body": None, "error": type(err).__name__}
            ok = status is not None and 200 <= status <= 299
            try:
                text = body.decode("utf-8") if ok and body is not None else None
            except UnicodeDecodeError as err:
                return {"http_status": status, "ok": False, "body": None, "error": type(err).__name__}
            return {"http_status": status, "ok": ok, "body": text, "error": None if status is not None else "timeout"}
        return _cached_fetch(key, url, fetch, cache_dir, attempt)

    def answer(rec: dict) -> dict:
        key = json.dumps([rec[c] for c in key_cols], default=str)
        return {**{c: rec[c] for c in key_cols}, **one(key, rec[url_col])}

    def run(batches):
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, max_concurrency)) as pool:
            for pdf in batches:
                rows = list(pool.map(answer, pdf.to_dict("records")))
                frame = pd.DataFrame(rows, columns=[*key_cols, "http_status", "ok", "body", "error"])
                frame["http_status"] = frame["http_status"].astype("Int32")
                yield frame

    return urls.select(*key_cols, url_col).mapInPandas(run, out_schema)
