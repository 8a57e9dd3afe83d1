"""End-to-end batch jobs that read, analyse and write, validating before any output is written."""
