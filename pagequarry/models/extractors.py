"""Extractors convert a file's bytes into the text of each page, in order, and raise an exception on corrupt input."""

from collections.abc import Callable, Iterable, Iterator

Extractor = Callable[[bytes], Iterable[str]]

# The PDF header can appear anywhere near the start of the file, not only at offset 0.
PDF_HEADER = b"%PDF-"
PDF_HEADER_SEARCH_BYTES = 1024


def form_feed_pages(content: bytes) -> Iterator[str]:
    """Stub extractor: split UTF-8 text into pages on form feed characters."""
    for page in content.split(b"\f"):
        yield page.decode("utf-8")


def pdf_pages(content: bytes) -> Iterator[str]:
    """Extract a PDF's text layer with PyMuPDF. Scanned pages yield empty text; non-PDF content is treated as corrupt."""
    if PDF_HEADER not in content[:PDF_HEADER_SEARCH_BYTES]:
        raise ValueError("the file has no PDF header")
    import pymupdf

    with pymupdf.open(stream=content, filetype="pdf") as document:
        if document.needs_pass:
            raise PermissionError("the file is encrypted")
        for page in document:
            yield page.get_text()


def pdf_or_text_pages(content: bytes) -> Iterable[str]:
    """Extract pages from a PDF, falling back to plain text if the file has no PDF header.

    Use only for sources known to contain both formats, because a missing PDF header is never reported as an error.
    """
    return (
        pdf_pages(content)
        if PDF_HEADER in content[:PDF_HEADER_SEARCH_BYTES]
        else form_feed_pages(content)
    )
