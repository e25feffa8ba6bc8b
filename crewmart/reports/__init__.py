"""Reports on the stored star schema. The fact table is not deduplicated, so duplicate rows are each counted."""
