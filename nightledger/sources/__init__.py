"""Reading the raw sources and publishing models by name."""

from nightledger.sources.catalog import (
    publish_view,
    read_source,
    read_sources,
    read_stream,
    source_path,
)

__all__ = ["publish_view", "read_source", "read_sources", "read_stream", "source_path"]
