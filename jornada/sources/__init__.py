"""Readers and writers: tables, form images, workbooks and report outputs."""
