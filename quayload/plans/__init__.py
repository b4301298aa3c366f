"""End-to-end jobs that read a delivery and write to a warehouse."""
