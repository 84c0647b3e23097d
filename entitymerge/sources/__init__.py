"""Source descriptors, schema binding and readers."""

from entitymerge.sources.schemas import (
    LISTING,
    SOCIAL,
    SOURCES,
    WEBSITE,
    SourceSpec,
    bind_schema,
    read_source,
    read_sources,
)

__all__ = [
    "LISTING",
    "SOCIAL",
    "SOURCES",
    "WEBSITE",
    "SourceSpec",
    "bind_schema",
    "read_source",
    "read_sources",
]
