"""Resolves relative links to absolute URLs according to RFC 3986, section 5.2.

``urllib.parse.urljoin`` lowercases the scheme, drops an empty query and raises on malformed hosts. Links are
matched to fetched URLs by exact string comparison, so any of these behaviours would lose pages.
"""

import re

# Captures the scheme, authority, path, query and fragment, each with its delimiter.
_URL_PARTS_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_link(base_url: str, href: str | None) -> str | None:
    """Resolve ``href`` against ``base_url``. Return ``None`` if the link is missing or empty."""
    if not href:
        return None
    scheme, authority, path, query, fragment = _URL_PARTS_PATTERN.match(href).groups("")
    if not scheme:
        scheme, base_authority, base_path, base_query, _ = _URL_PARTS_PATTERN.match(
            base_url
        ).groups("")
        if not authority:
            authority = base_authority
            if not path:
                return scheme + authority + base_path + (query or base_query) + fragment
            if not path.startswith("/"):
                base_dir = (
                    "/"
                    if authority and not base_path
                    else base_path[: base_path.rfind("/") + 1]
                )
                path = base_dir + path
    return scheme + authority + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    if "/." not in "/" + path:
        return path
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix(root).split("/")
    output_segments = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments[-1] in (".", ".."):
        output_segments.append("")
    return root + "/".join(output_segments)
