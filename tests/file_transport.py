"""Answers HTTP requests from files, so that fetching can be tested without a network."""

import os
import urllib.parse

from tableworks.sources.rest import HttpTransport


class FileTransport(HttpTransport):
    """Answers GETs from files: ``<root>/<last url segment>/<k=v&...>.body``
    (parameters sorted).  A missing file is a 404.  Lets paging and error
    handling be exercised with no network or server."""

    def __init__(self, root: str, pause: float = 0.0):
        super().__init__(pause=pause)
        self.root = root

    def get(self, url, params=None):
        segment = urllib.parse.urlparse(url).path.rstrip("/").rsplit("/", 1)[-1] or "index"
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlparse(url).query))
        query.update(params or {})
        name = "&".join(f"{k}={v}" for k, v in sorted(query.items())) or "_"
        path = os.path.join(self.root, segment, urllib.parse.quote(name, safe="=&") + ".body")
        if not os.path.exists(path):
            return 404, "not found", {}, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read(), {}, None
