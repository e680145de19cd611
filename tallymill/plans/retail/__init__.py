"""The retail star schema and its rollups."""
