"""Table readers that apply declared schemas: Parquet files and relational databases."""

from .files import read_table, scan_files
from .jdbc import read_jdbc_table

__all__ = ["read_jdbc_table", "read_table", "scan_files"]
