"""HTTP sources as distributed reads.

* :func:`fetch_by_key` - one GET per row of a key table, run inside
  ``mapInPandas`` so requests spread over the executors; returns
  (key, status, body, error) instead of failing the job.
* :func:`snapshot_api` - the root document's keys are categories; each
  category body is fetched once and stored unchanged, one folder per
  category.
* :class:`RestPagesDataSource` - a Python data source reading a collection
  by offset pages; partition i of n reads pages i, i+n, ... until a short or
  empty page.  Errors are retried and then fail the read, so an outage is
  never mistaken for the last page.

The ``fetch`` argument is a function ``url -> (status, text)``; the
default uses ``urllib`` and therefore serves ``http(s)://`` and
``file://`` URLs alike.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Fetch = Callable[[str], tuple[int, str]]


def urllib_fetch(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``url``; returns (status, body).  ``file://`` URLs report 200."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", "replace")


def fetch_with_retry(fetch: Fetch, url: str, attempts: int = 3, backoff_s: float = 0.5) -> tuple[int, str]:
    """Retry transport errors and 5xx answers; re-raise after the last try."""
    last: Exception | None = None
    for i in range(attempts):
        try:
            status, body = fetch(url)
            if status < 500:
                return status, body
            last = RuntimeError(f"HTTP {status} for {url}")
        except Exception as exc:  # transport errors are retried
            last = exc
        time.sleep(backoff_s * (2 ** i))
    raise RuntimeError(f"giving up on {url}") from last


def fetch_by_key(keys: DataFrame, url_template: str, key_col: str = "key", fetch: Fetch | None = None,
                 attempts: int = 2) -> DataFrame:
    """One GET per key (``url_template.format(key=...)``); a failed request
    becomes a row with its error text."""
    fetch = fetch or urllib_fetch

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for k in pdf[key_col].tolist():
                url = url_template.format(key=k)
                try:
                    status, body = fetch_with_retry(fetch, url, attempts, 0.05)
                    out.append((str(k), status, body, None))
                except Exception as exc:
                    out.append((str(k), None, None, f"{type(exc).__name__}: {exc.__cause__ or exc}"))
            yield pd.DataFrame(out, columns=["key", "status", "body", "error"])

    return keys.select(F.col(key_col).cast("string").alias(key_col)).mapInPandas(
        run, "key string, status int, body string, error string")


def snapshot_api(spark: SparkSession, root_url: str, out: str, fetch: Fetch | None = None) -> DataFrame:
    """Read the root document, fetch every category's body and write each
    body unchanged as text under ``out/category=<name>``.

    Returns the rows as fetched: each url is asked once, whatever is read later.
    """
    fetch = fetch or urllib_fetch
    status, body = fetch_with_retry(fetch, root_url)
    root = spark.createDataFrame([(body,)], "body string")
    cats = root.select(F.explode(F.from_json("body", "map<string,string>")).alias("category", "url"))
    fetched = fetch_by_key(cats.select(F.col("url").alias("key")), "{key}", fetch=fetch)
    rows = cats.join(fetched.withColumnRenamed("key", "url"), "url").select("category", "url", "status", "body", "error").checkpoint()
    rows.filter(F.col("body").isNotNull()).select("category", "body").write.mode("overwrite") \
        .partitionBy("category").text(out)
    return rows


class _PagePartition(InputPartition):
    def __init__(self, index: int, count: int):
        self.index = index
        self.count = count


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", "50"))
        self.n_partitions = int(options.get("partitions", "4"))
        self.key_field = options.get("key_field", "id")
        self.attempts = int(options.get("attempts", "3"))

    def partitions(self):
        return [_PagePartition(i, self.n_partitions) for i in range(self.n_partitions)]

    def read(self, partition: _PagePartition):
        page = partition.index
        while True:
            offset = page * self.page_size
            status, body = fetch_with_retry(urllib_fetch, self.url.format(offset=offset, limit=self.page_size),
                                            self.attempts, 0.2)
            if status >= 400:
                raise RuntimeError(f"HTTP {status} reading offset {offset}")
            items = json.loads(body) if body.strip() else []
            for item in items:
                yield (str(item.get(self.key_field)), json.dumps(item, ensure_ascii=False), offset)
            if len(items) < self.page_size:
                break
            page += partition.count


class RestPagesDataSource(DataSource):
    """``spark.read.format("rest_pages").option("url", ".../items?offset={offset}&limit={limit}")``"""

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return "object_id string, object_value string, page_offset int"

    def reader(self, schema) -> DataSourceReader:
        return RestPagesReader(self.options)


def read_rest_pages(spark: SparkSession, url: str, page_size: int = 50, partitions: int = 4,
                    key_field: str = "id") -> DataFrame:
    """Offset-paged REST read as a DataFrame of (object_id, raw JSON)."""
    spark.dataSource.register(RestPagesDataSource)
    return (spark.read.format("rest_pages").option("url", url).option("page_size", str(page_size))
            .option("partitions", str(partitions)).option("key_field", key_field).load())
