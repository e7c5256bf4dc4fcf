"""Models and questions composed from the building blocks: the trip warehouse, the
incremental pipeline, analytical questions, loaders and reports."""
