"""Extract the status, headers, page text and links from archived HTTP responses."""

import codecs
import re
import zlib
from html import unescape
from typing import NamedTuple

from firmroll.llm.warc import Headers, parse_headers

# A body that expands beyond this size is reported as a likely decompression bomb, not converted.
_MAX_DECOMPRESSED_BYTES = 256 * 1024**2

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_PATTERN = re.compile(r"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)

# Each pattern also terminates at the end of the page or at the next tag, so malformed markup
# never causes the rest of the page to be rescanned.
_ATTRIBUTES_PATTERN = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+"""
_HIDDEN_CONTENT_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^<>]*+>(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG_PATTERN = re.compile(rf"<[/!?]?[A-Za-z]{_ATTRIBUTES_PATTERN}>")
_LINK_PATTERN = re.compile(
    r"""<[Aa]\s[^<>]*?\b(?i:href)\s*=\s*(?:"([^<"]*)"|'([^<']*)'|([^\s<>]+))"""
)

# Block-level elements, which browsers render on their own lines.
_BLOCK_TAG_NAMES = (
    "p|li|br|div|ul|h[1-6]|address|article|aside|blockquote|dd|dl|dt|figcaption|figure|footer|form"
    "|header|hr|main|nav|ol|option|pre|section|table|td|th|tr"
)
_BLOCK_TAG_PATTERN = re.compile(
    rf"</?(?i:{_BLOCK_TAG_NAMES})(?=[\s/>]){_ATTRIBUTES_PATTERN}>"
)


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded ``payload``."""

    status: int
    headers: Headers
    fields: dict[str, str]
    payload: bytes


class Page(NamedTuple):
    """A page's title, visible text and unresolved link targets."""

    title: str | None
    text: str
    links: list[str]


def parse_response(block: bytes) -> Response:
    """Parse an HTTP response; raise ``ValueError`` if it has no valid status line."""
    header_bytes, *payload = _HEADER_END_PATTERN.split(block, 1)
    status_match = _STATUS_PATTERN.match(header_text := header_bytes.decode("latin-1"))
    if not status_match:
        raise ValueError("not an HTTP response")
    return Response(
        int(status_match[1]), *parse_headers(header_text), b"".join(payload)
    )


def read_page(response: Response) -> Page | None:
    """Extract the page from an HTML or plain-text response; raise ``ValueError`` if corrupt."""
    content_type = response.fields.get("content-type", "text/html")
    mime_type = content_type.partition(";")[0].strip().lower()
    if mime_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    content = _decode(
        _decompress(dechunk_payload(response), response.fields), content_type
    )
    return Page(None, content, []) if mime_type == "text/plain" else parse_html(content)


def dechunk_payload(response: Response) -> bytes:
    """Return the payload with chunked transfer encoding removed, if the crawler left it in."""
    if "chunked" not in response.fields.get("transfer-encoding", "").lower():
        return response.payload
    chunks, offset = [], 0
    while (match := _CHUNK_SIZE_PATTERN.match(response.payload, offset)) and (
        size := int(match[1], 16)
    ):
        offset = min(match.end() + size, len(response.payload))
        chunks.append(response.payload[match.end() : offset])
    return b"".join(chunks) if chunks or match else response.payload


def parse_html(markup: str) -> Page:
    """Extract a page's title, links and visible text, with one line per block element."""
    titles = []

    def strip_hidden_content(match: re.Match) -> str:
        if match[1] and match[1].lower() == "title":
            titles.append(_normalize_text(match[2]))
        return ""

    body = _HIDDEN_CONTENT_PATTERN.sub(strip_hidden_content, markup)
    lines = (
        _normalize_text(_TAG_PATTERN.sub("", block))
        for block in _BLOCK_TAG_PATTERN.split(body)
        if block
    )
    links = [unescape("".join(groups)) for groups in _LINK_PATTERN.findall(body)]
    return Page(titles[0] if titles else None, "\n".join(filter(None, lines)), links)


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _decompress(content: bytes, fields: dict[str, str]) -> bytes:
    encoding = fields.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return content
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Try a gzip or zlib header first, then raw deflate, which some servers send.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(content, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("the body cannot be inflated whole")


def _decode(content: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, in that order; default to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        content[:1024].decode("latin-1")
    )
    if charset_match and not content.startswith(codecs.BOM_UTF8):
        try:
            return content.decode(charset_match[1], "replace")
        except (LookupError, UnicodeError):
            pass
    return content.decode("utf-8-sig", "replace")
