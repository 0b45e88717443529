"""A Spark data source for web archives (WARC, ISO 28500), and deduplicated page archiving."""

from subpop.llm.warc.pages import archive_pages, archived_pages
from subpop.llm.warc.source import WarcDataSource, read_warc, write_warc

__all__ = [
    "WarcDataSource",
    "archive_pages",
    "archived_pages",
    "read_warc",
    "write_warc",
]
