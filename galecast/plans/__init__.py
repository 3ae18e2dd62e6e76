"""End-to-end jobs: read landed inputs, build layered tables, publish."""
