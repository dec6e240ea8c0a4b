"""Export, import and restore of whole schemas as Parquet snapshots."""
