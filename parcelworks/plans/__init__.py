"""End-to-end pipelines, from input directories to published outputs."""
