"""Landing-file readers: product CSV, customer XLSX workbooks, order JSON documents."""

__all__ = []
