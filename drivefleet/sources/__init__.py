"""Where snapshot files come from: file trees on storage or a table of file texts."""

from drivefleet.sources.file_tree import choose_files, discover_files, list_file_tree
from drivefleet.sources.scan import check_files, parse_lines, scan_fields

__all__ = ["check_files", "choose_files", "discover_files", "list_file_tree", "parse_lines", "scan_fields"]
