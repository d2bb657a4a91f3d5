"""Where the input tables live: one Parquet file or folder per table below a root."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableLayout:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    @property
    def tour_views(self) -> list[str]:
        """Current and legacy tour view tables, read together."""
        return [self.path("tour_page_views"), self.path("tour_page_views_legacy")]

    @property
    def destination_views(self) -> list[str]:
        return [self.path("destination_page_views")]

    @property
    def content_embeddings(self) -> str:
        return self.path("tour_content_embeddings")
