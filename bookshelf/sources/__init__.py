"""Reading and writing the catalogue tables, the request log and job outputs."""

from bookshelf.sources.tables import (
    Tables, archive_requests, export_json, read_payloads, read_request_lines, scan_table, write_table,
)

__all__ = ["Tables", "archive_requests", "export_json", "read_payloads", "read_request_lines", "scan_table",
           "write_table"]
