"""An API for the tests whose list changes between requests. Its rows and credentials are made up.

Tasks run in processes of their own, so requests are counted in a file.
"""

from __future__ import annotations

import fcntl
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

from stockframe.sources.client import ApiResponse, Endpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://erp.example/entity/assortment"


@dataclass
class ShiftingApi:
    """Answers request n from ``states[n]``, and all later ones from the last. A name stands for a row with that id.

    ``refuse`` gives the status for a page's offset or a card's address, or nothing to serve it.
    """

    journal: Path
    states: Sequence[Sequence]
    refuse: Callable[[int | str], int | None] = lambda _: None
    cards: Mapping[str, object] = field(default_factory=dict)
    sizes: bool = True

    def endpoint(
        self, page_size: int = 20, max_in_flight: int = 3, **options
    ) -> Endpoint:
        options |= {"page_size": page_size, "max_in_flight": max_in_flight}
        return Endpoint(URL, wait_seconds=0, transport=self, **options)

    def requests(self) -> list[dict]:
        return (
            list(map(json.loads, self.journal.read_text().splitlines()))
            if self.journal.exists()
            else []
        )

    def __call__(self, url, headers, timeout) -> ApiResponse:
        query = {
            name: int(value)
            for name, value in parse_qsl(urlsplit(url).query)
            if value.isdecimal()
        }
        with self.journal.open("a") as journal:
            fcntl.flock(journal, fcntl.LOCK_EX)
            rows = self.states[min(len(self.requests()), len(self.states) - 1)]
            print(json.dumps({"url": url, **query, **headers}), file=journal)
        if status := self.refuse(query.get("offset", url)):
            return ApiResponse(status)
        if not query:
            return (
                ApiResponse(200, json.dumps(self.cards[url]))
                if url in self.cards
                else ApiResponse(404)
            )
        page = [
            {"id": row} if isinstance(row, str) else row
            for row in rows[query["offset"] :][: query["limit"]]
        ]
        return ApiResponse(
            200,
            json.dumps(
                {"meta": {"size": len(rows)} if self.sizes else {}, "rows": page}
            ),
        )
