"""One HTTP request, as a task makes it."""

from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError


def get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """The status and the whole text of the answer, also of a refusal. Both are None if no answer came."""
    try:
        with _open(url, timeout) as answer:
            return answer.status, answer.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def _open(url: str, timeout: float):
    try:
        return request.urlopen(url, timeout=timeout)
    except HTTPError as refusal:
        return refusal
