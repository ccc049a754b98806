"""The paged listing service as a Spark data source, for tables and for streams.

Register the source for a transport, then read it like any other::

    spark.dataSource.register(listing_service(transport, url))
    spark.read.format("listing_service").load()
    spark.readStream.format("listing_service").load()

The transport answers three kinds of request with a status and a body: without parameters the days that
the service has, as a JSON list; with a ``date`` that day's page numbers; with ``date`` and ``page`` the page.
Days are read side by side, and one task reads a day. Where there are many days, a task reads several that
follow each other, as starting a task takes longer than reading a short day. A day's pages are asked for one by
one in ascending order, as whether the day goes on depends on how many pages have failed, and each is handed to
Spark before the next is asked for, so a task holds one page at a time.

A stream's position is the last day it has read. It is saved in the checkpoint before the day's rows are
written, so a stopped stream reads exactly the days that were not finished. A page that is repaired after its
day was read is not read again.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

Transport = Callable[[str, dict], "tuple[int | None, str | None]"]


class Days(InputPartition):
    """The days that one task reads."""

    def __init__(self, days: list[str]):
        self.days = days


def listing_service(
    transport: Transport, url: str, name: str = "listing_service", max_failures: int = 5, most_tasks: int = 96
) -> type[DataSource]:
    """A data source of the rows (snapshot_date, page, body) that ``transport`` answers without failure.

    A day ends with its last page or its ``max_failures``-th failed one. Bodies are passed on unchanged,
    also null ones. The days are shared out evenly among at most ``most_tasks`` tasks.
    """

    def ask(**params) -> list:
        status, body = transport(url, params)
        if status is None or status >= 400:
            raise ConnectionError(f"the listing service answered {status} to {params or 'the request for its days'}")
        return json.loads(body)

    def share_out(days: list[str]) -> list[Days]:
        tasks = min(len(days), most_tasks)
        ends = [len(days) * i // tasks for i in range(tasks + 1)] if tasks else []
        return [Days(days[start:end]) for start, end in pairwise(ends)]

    def read_day(text: str) -> Iterator[tuple]:
        day, failures = dt.date.fromisoformat(text), 0
        for page in sorted(ask(date=text)):
            status, body = transport(url, {"date": text, "page": page})
            if status is not None and status < 400:
                yield day, page, body
                continue
            failures += 1
            if failures == max_failures:
                return

    def read_days(partition: Days) -> Iterator[tuple]:
        for day in partition.days:
            yield from read_day(day)

    class TableReader(DataSourceReader):
        def partitions(self) -> list[Days]:
            return share_out(sorted(ask()))

        def read(self, partition: Days) -> Iterator[tuple]:
            return read_days(partition)

    class StreamReader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"last_day": ""}

        def latestOffset(self) -> dict:
            return {"last_day": max(ask(), default="")}

        def partitions(self, start: dict, end: dict) -> list[Days]:
            return share_out([d for d in sorted(ask()) if start["last_day"] < d <= end["last_day"]])

        def read(self, partition: Days) -> Iterator[tuple]:
            return read_days(partition)

    class ListingService(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "snapshot_date date, page int, body string"

        def reader(self, schema) -> DataSourceReader:
            return TableReader()

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamReader()

    return ListingService
