"""Reports on enriched comments: audience sentiment, emotions, entities and trends over time."""

# Default grouping columns for reports that take a ``by`` argument.
PER_VIDEO = ("video_id",)
