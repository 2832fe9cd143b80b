"""HTTP client for lookup services."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

from canteiro.sources.fetch import LookupResponse, LookupRequest

_CONNECTIONS = {"http": HTTPConnection, "https": HTTPSConnection}
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 5


@dataclass
class HttpLookup:
    """Send GET requests to ``url_template`` with ``{cnpj}`` substituted. Each task reuses one keep-alive connection.

    Only same-host redirects are followed, so credentials in ``headers`` are never sent to another server.
    """

    url_template: str
    connect_timeout: float = 5.0
    read_timeout: float = 20.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    _connection: HTTPConnection | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        url = urlsplit(self.url_template)
        if (
            url.scheme not in _CONNECTIONS
            or not url.netloc
            or "{cnpj}" not in url.path + url.query
        ):
            raise ValueError(
                "url_template must be an http(s) address with {cnpj} in its path or query"
            )
        if min(self.connect_timeout, self.read_timeout) <= 0:
            raise ValueError("timeouts must be positive")

    def __getstate__(self) -> dict:
        return {**vars(self), "_connection": None}

    def __call__(self, request: LookupRequest) -> LookupResponse:
        """Return the service's response, or an empty response on a transport failure."""
        url = self.url_template.replace("{cnpj}", quote(request.cnpj, safe=""))
        for _ in range(_MAX_REDIRECTS + 1):
            response, location = self._get(url)
            if (
                response.http_status in _REDIRECTS
                and location == url.replace("http:", "https:", 1) != url
            ):
                self._connection.close()
                self.url_template, url = (
                    self.url_template.replace("http:", "https:", 1),
                    location,
                )
            if (
                response.http_status not in _REDIRECTS
                or urlsplit(location)[:2] != urlsplit(url)[:2]
            ):
                return response
            url = location
        return LookupResponse()

    def connect(self) -> HTTPConnection:
        """Open a connection. Override this for proxies or client certificates."""
        url = urlsplit(self.url_template)
        connection = _CONNECTIONS[url.scheme](url.netloc, timeout=self.connect_timeout)
        connection.connect()
        connection.sock.settimeout(self.read_timeout)
        return connection

    def _get(self, url: str) -> tuple[LookupResponse, str]:
        """Send a GET request and return the response with its resolved ``Location`` URL.

        Servers drop idle connections, for example during a backoff. A stale connection is not a request failure, so
        the request is retried once on a new connection.
        """
        parts = urlsplit(url)
        target = urlunsplit(("", "", parts.path or "/", parts.query, ""))
        reused = self._connection is not None and self._connection.sock is not None
        try:
            if not reused:
                self._connection = self.connect()
            self._connection.request(
                "GET", target, headers={"User-Agent": "canteiro", **self.headers}
            )
            with self._connection.getresponse() as response:
                body = response.read().decode("utf-8-sig", "replace")
        except (OSError, HTTPException) as error:
            if self._connection:
                self._connection.close()
            return (
                self._get(url)
                if reused and isinstance(error, ConnectionError)
                else (LookupResponse(), url)
            )
        lookup_response = LookupResponse(
            response.status, body, response.getheader("Retry-After")
        )
        return lookup_response, urljoin(url, response.getheader("Location", ""))
